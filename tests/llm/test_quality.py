from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    prose,
    read_rows,
)
from tremorline.llm import quality
from tremorline.llm.linear import SparseRows, fit_logistic
from tremorline.llm.quality import document_quality, fit_quality_model, score_quality
from tremorline.llm.weak_labels import fit_label_model, sigmoid


def junk(seed: int, words: int = 80) -> str:
    """Generate synthetic low-quality text, using the seed to pick one of four corruption types."""
    tokens = prose(seed, words).replace(".", "").split()
    return [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " | ".join(tokens),
        " ".join(tokens[:1] * words),
    ][seed % 4]


def test_predictions_match_held_out_labels(spark, sample):
    kept_by_id = {
        row.doc_id: row.kept for row in document_quality(spark, sample).collect()
    }
    labels = read_rows(sample, "labels")
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.98
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.05
    )


def test_every_row_is_scored_and_only_blank_texts_score_zero(spark, corpus):
    rows = document_quality(spark, corpus).collect()
    expected = Counter(
        (row["doc_id"], not (row["text"] or "").strip()) for row in read_rows(corpus)
    )
    assert Counter((row.doc_id, row.quality == 0) for row in rows) == expected
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5) for row in rows
    )


def test_model_classifies_texts_too_short_for_heuristics(spark, monkeypatch):
    monkeypatch.setattr(quality, "FOLD_TEXTS", 100)
    model = fit_quality_model(
        make_documents_df(spark, [*map(prose, range(300)), *map(junk, range(100))]),
        max_texts=300,
    )
    held_out = [
        *(prose(seed, 15) for seed in range(500, 508)),
        *(junk(seed, 9) for seed in range(500, 508)),
    ]
    scored = sorted(score_quality(make_documents_df(spark, held_out), model).collect())
    assert [row.kept for row in scored] == [True] * 8 + [False] * 8


def test_long_texts_without_spaces_are_rejected(spark):
    docs = make_documents_df(
        spark,
        [
            *map(prose, range(100)),
            *("".join(prose(seed).split()) for seed in range(20)),
        ],
    )
    scored = sorted(score_quality(docs, fit_quality_model(docs)).collect())
    assert [row.kept for row in scored] == [True] * 100 + [False] * 20


def test_scoring_clean_corpus_keeps_prose_and_preserves_columns(cluttered):
    rows = score_quality(cluttered, fit_quality_model(cluttered)).collect()
    assert_columns_preserved(rows)
    assert all(row.kept for row in rows if len(row.text or "") > 100)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    votes = np.where(rng.random((60_000, 5)) < accuracies, labels, -labels) * (
        rng.random((60_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies, *accuracies], abs=0.02
    )
    is_good = labels[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    matrix = np.random.default_rng(0).normal(size=(200, 3))
    weights = np.array([2.0, -1.0, 0.0])
    features = SparseRows(matrix.shape, *np.nonzero(matrix), matrix.ravel())
    assert fit_logistic(
        features, sigmoid(matrix @ weights), ridge=1e-8
    ) == pytest.approx(weights, abs=1e-3)
