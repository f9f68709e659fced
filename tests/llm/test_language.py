import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    make_document,
    documents,
    make_documents_df,
    prose,
    read_rows,
    write_corpus,
)
from tremorline.llm.arrays import lengths_to_offsets
from tremorline.llm.language import (
    document_languages,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    viterbi,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(doc_id, prose(doc_id, language=lang), lang)
        for lang in SYLLABLES
        for doc_id in range(100, 140)
    ]
    return fit_language_model(documents(spark, rows), max_texts=20)


def collect_predictions(spark, model, texts: list[str | None]) -> list:
    return sorted(identify_languages(make_documents_df(spark, texts), model).collect())


def test_predicts_language_of_held_out_documents(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(sample)}
    rows = document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus):
    expected = Counter(
        (row["doc_id"], not any(map(str.isalpha, row["text"] or "")))
        for row in read_rows(corpus)
    )
    rows = document_languages(spark, corpus).collect()
    assert Counter((row.doc_id, row.lang_pred == "und") for row in rows) == expected


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        make_document(
            n, prose(n), "leak" if zlib.crc32(str(n).encode()) % 4 == 2 else "north"
        )
        for n in range(40)
    ]
    assert {
        row.lang_pred
        for row in document_languages(spark, write_corpus(tmp_path, rows)).collect()
    } == {"north"}


def test_mixed_text_is_segmented_at_language_boundaries(spark, model):
    segments = [
        prose(1, 20, "south"),
        prose(2, 60, "north"),
        prose(3, 1, "east"),
        prose(4, 10, "north"),
    ]
    text = " ".join(segments)
    _, row = collect_predictions(spark, model, ["ñó 😀", text])
    assert [text[span.start : span.end] for span in row.spans] == segments
    assert [span.lang for span in row.spans] == ["south", "north", "east", "north"]
    assert row.lang_pred == "north"
    assert row.score == pytest.approx(
        sum(map(str.isalpha, segments[1] + segments[3])) / sum(map(str.isalpha, text))
    )


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model):
    [row] = collect_predictions(
        spark, model, [f"{prose(1, 20)} ciónado {prose(2, 20)}"]
    )
    assert [span.lang for span in row.spans] == ["north"]


def test_score_is_zero_for_unknown_script_or_empty_model(spark, model):
    rows = collect_predictions(
        spark, model, ["漢字 かな", "1 2", "\N{DEVANAGARI SIGN ANUSVARA}"]
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("east", 0),
        ("und", 0),
        ("und", 0),
    ]
    unlabelled_df = documents(
        spark, [make_document(1, "text", lang=None), make_document(2, "42", lang=None)]
    )
    empty_model = fit_language_model(unlabelled_df)
    assert [
        (row.lang_pred, row.score, row.spans)
        for row in collect_predictions(spark, empty_model, ["text"])
    ] == [("und", 0, [])]
    assert [
        row.doc_id
        for row in filter_by_language_score(unlabelled_df, empty_model).collect()
    ] == [1]


def test_filter_drops_non_alphabetic_and_low_score_texts_and_preserves_columns(
    spark, model, cluttered
):
    filtered_rows = filter_by_language_score(
        cluttered.filter("doc_id IS DISTINCT FROM 18"), model
    ).collect()
    assert_columns_preserved(filtered_rows)
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        [*range(12), 16, 17, 19, 19, 19, 20, 20, None, None]
    )
    assert filter_by_language_score(
        make_documents_df(spark, [" ".join(prose(1, 40, lang) for lang in SYLLABLES)]),
        model,
    ).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=4), st.integers(0, 6), st.integers(0, 1000))
def test_viterbi_finds_optimal_path_for_each_text(lengths, penalty, seed):
    offsets = lengths_to_offsets(np.array(lengths, int))
    scores = (
        np.random.default_rng(seed).integers(-9, 1, (offsets[-1], 3)).astype(np.float32)
    )
    labels = viterbi(scores, offsets, penalty)

    def score_path(start: int, path: tuple) -> float:
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(
                scores[word_index, label]
                for word_index, label in enumerate(path, start)
            )
            - penalty * switches
        )

    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        assert score_path(start, labels[start:end]) == max(
            score_path(start, path) for path in paths
        )
