import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    prose,
    read_rows,
)
from tremorline.llm import prefix_doubling
from tremorline.llm.arrays import byte_view
from tremorline.llm.suffix_dedup import remove_repeated_spans, repeated_passages
from tremorline.llm.winnowing import anchored_runs


def brute_force_removals(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(text[start : start + width]) for start in range(len(text) - width + 1)]
        for text in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for text, doc_hashes in zip(encoded, window_hashes):
        is_removed = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                is_removed[start : start + width] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(bounds[::2], bounds[1::2])),
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
            )
        )
    return results


def collect_removals(
    spark, texts: list[str | None], **options: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    rows = sorted(
        remove_repeated_spans(make_documents_df(spark, texts), **options).collect()
    )
    return [([tuple(span) for span in row.removed], row.kept_bytes) for row in rows]


def test_repeated_passages_matches_brute_force(spark, corpus):
    docs = read_rows(corpus)
    expected = Counter(
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_removals([doc["text"] for doc in docs], 200)
        )
        for size in [len((doc["text"] or "").encode())]
    )
    assert Counter(map(tuple, repeated_passages(spark, corpus).collect())) == expected


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    texts = [
        "<abcde>",
        "[abcde]",
        "(wxyz)",
        "{wxyz}",
        "111111",
        "22222",
        "kl",
        "mno",
        "klmno",
        None,
    ]
    assert collect_removals(spark, texts, min_bytes=5, first_width=2) == [
        ([(1, 6)], b"<>"),
        ([(1, 6)], b"[]"),
        ([], b"(wxyz)"),
        ([], b"{wxyz}"),
        ([(0, 6)], b""),
        *(([], text) for text in (b"22222", b"kl", b"mno", b"klmno", b"")),
    ]


@pytest.mark.parametrize(
    ("min_bytes", "first_width", "varied_pieces"), [(14, 4, 20_000), (17, 9, 3)]
)
def test_matches_brute_force_on_binary_alphabet(
    spark, many_slices, monkeypatch, min_bytes, first_width, varied_pieces
):
    monkeypatch.setattr(prefix_doubling, "VARIED_PIECES", varied_pieces)
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(50)]
    assert collect_removals(
        spark, texts, min_bytes=min_bytes, first_width=first_width
    ) == brute_force_removals(texts, min_bytes)


def test_matches_brute_force_on_long_periodic_and_frequent_passages(spark):
    long_text = prose(1, words=25_000, language="south")
    shared_passage = prose(2, words=60)
    texts = [
        long_text,
        long_text[:70_000] + "!" + long_text[70_000:],
        "z" * 70_000,
        "ab " * 67,
        "cd " * 68,
    ]
    texts += [
        prose(seed, words=seed % 40) + shared_passage + str(seed)
        for seed in range(3, 700)
    ]
    assert collect_removals(spark, texts) == brute_force_removals(texts, 200)


def test_preserves_columns_and_replaces_partial_utf8_characters(spark, cluttered):
    assert_columns_preserved(
        remove_repeated_spans(cluttered, first_width=200).collect()
    )
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, ["abcé1", "abcè2"]), min_bytes=4
    )
    assert sorted(row.kept_text for row in deduped_df.collect()) == ["�1", "�2"]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", max_size=30), max_size=6),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_each_window_is_in_one_run_and_equal_windows_share_an_anchor(
    texts, width, ngram_size
):
    seen, anchors_by_window = [], defaultdict(set)
    for runs in anchored_runs(
        *byte_view(pa.array(texts, pa.string())), width, min(ngram_size, width)
    ):
        for row, run_start, length, anchor in zip(*runs):
            for start in range(run_start, run_start + length):
                seen.append((row, start))
                anchors_by_window[texts[row][start : start + width]].add(anchor)
    assert seen == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())
