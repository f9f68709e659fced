"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document, and ``weak_labels`` estimates their accuracies from the votes
across the corpus. Its posteriors are the soft labels for a linear model on hashed words and word shapes, which can
also score the texts on which the labelling functions abstain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, lit, pmod

from tremorline.llm.arrays import Words, changes, segment_ids, chunk_by_bytes
from tremorline.llm.corpus import read_documents, sanitize_text, sample_texts
from tremorline.llm.linear import SparseRows, fit_logistic
from tremorline.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from tremorline.scratch import discarding_steps

TRAINING_TEXTS = 12_000
# Each task fits a model on about this many training texts, and the weights are averaged (Mann et al., 2009).
FOLD_TEXTS = 2_000
MIN_QUALITY = 0.5
# The labelling functions abstain on texts below both of these minimums.
MIN_WORDS, MIN_BYTES = 20, 300

# Bit flags for the traits that make up a word's shape.
_LOWER, _UPPER, _DIGIT, _SYMBOL, _ENDS_SENTENCE, _SHORT, _OVERLONG, _REPEATS = (
    1 << bit for bit in range(8)
)
_TRAIT_PATTERNS = {
    _LOWER: r"[\p{Ll}\p{Lo}]",
    _UPPER: r"\p{Lu}",
    _DIGIT: r"[0-9]",
    _SYMBOL: r"[\p{S}#%&*@\\_{}]|[!?]{2}",
    _ENDS_SENTENCE: r"[\p{L}\p{M}][.!?。]$",
    _SHORT: r"^\p{L}{1,3}$",
    _OVERLONG: r"[!-~]{40}",
}
_SHAPES = np.arange(2 * _REPEATS)
_WORD_SLOTS = 1 << 16
_FEATURES = _WORD_SLOTS + len(_SHAPES) ** 2 + 1
_RIDGE = 1e-4


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic on the fraction of words with all of the ``having`` flags and none of the ``lacking`` flags.

    It votes good if the fraction is within ``usual``, bad if it is outside ``tolerable``, and abstains otherwise.
    """

    having: int
    lacking: int
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def votes(self, shape_fractions: np.ndarray) -> np.ndarray:
        fraction = (
            shape_fractions[:, _SHAPES & (self.having | self.lacking) == self.having]
            .sum(axis=1)
            .round(9)
        )
        is_usual, is_tolerable = (
            (low <= fraction) & (fraction <= high)
            for low, high in (self.usual, self.tolerable)
        )
        return np.select([is_usual, is_tolerable], [GOOD, ABSTAIN], BAD)


LABELLERS = {
    "capitals": LabellingFunction(_UPPER, _LOWER, usual=(0, 0.1), tolerable=(0, 0.4)),
    "symbols": LabellingFunction(_SYMBOL, 0, usual=(0, 0.03), tolerable=(0, 0.2)),
    "no_letters": LabellingFunction(
        0, _LOWER | _UPPER, usual=(0, 0.1), tolerable=(0, 0.3)
    ),
    "stutter": LabellingFunction(_REPEATS, 0, usual=(0, 0.1), tolerable=(0, 0.3)),
    "blobs": LabellingFunction(_OVERLONG, 0, usual=(0, 0.01), tolerable=(0, 0.1)),
    "plain_words": LabellingFunction(
        _LOWER,
        _DIGIT | _SYMBOL | _OVERLONG | _REPEATS,
        usual=(0.8, 1),
        tolerable=(0.65, 1),
    ),
    "short_words": LabellingFunction(
        _SHORT, _REPEATS, usual=(0.2, 0.7), tolerable=(0.08, 0.9)
    ),
    "sentences": LabellingFunction(
        _ENDS_SENTENCE, _REPEATS, usual=(0.04, 0.25), tolerable=(0.01, 0.6)
    ),
}


@dataclass(frozen=True)
class _ShapedWords:
    """Word and byte counts for a batch of texts, plus each word's text index, vocabulary index and shape."""

    sizes: np.ndarray
    byte_sizes: np.ndarray
    vocabulary: pa.Array
    text: np.ndarray
    code: np.ndarray
    shape: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_ShapedWords":
        words = Words.of(texts)
        vocabulary, codes = words.vocabulary()
        traits = sum(
            np.uint8(trait) * np.asarray(pc.match_substring_regex(vocabulary, pattern))
            for trait, pattern in _TRAIT_PATTERNS.items()
        )
        word_counts = np.diff(words.offsets)
        text_indices = segment_ids(word_counts)
        shapes = traits[codes] + np.uint8(_REPEATS) * ~changes(text_indices, codes)
        return cls(
            word_counts, np.diff(words.bounds), vocabulary, text_indices, codes, shapes
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        counts = np.bincount(
            self.text * len(_SHAPES) + self.shape,
            minlength=len(self.sizes) * len(_SHAPES),
        )
        fractions = (
            counts.reshape(-1, len(_SHAPES)) / np.maximum(self.sizes, 1)[:, None]
        )
        votes = np.column_stack(
            [labeller.votes(fractions) for labeller in LABELLERS.values()]
        )
        votes[(self.sizes < MIN_WORDS) & (self.byte_sizes < MIN_BYTES)] = ABSTAIN
        return votes

    def features(self) -> SparseRows:
        """Return the square-root frequencies of hashed words and shape bigrams, plus a bias term."""
        hashes = pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
        prev_shape = np.where(
            changes(self.text), _LOWER | _ENDS_SENTENCE, np.roll(self.shape, 1)
        ).astype(np.int64)
        columns = (hashes % _WORD_SLOTS).astype(np.int64)[
            self.code
        ], _WORD_SLOTS + prev_shape * len(_SHAPES) + self.shape
        cells, counts = np.unique(
            np.concatenate([self.text * _FEATURES + col for col in columns]),
            return_counts=True,
        )
        (row, column), num_texts = np.divmod(cells, _FEATURES), len(self.sizes)
        return SparseRows(
            (num_texts, _FEATURES),
            np.append(row, np.arange(num_texts)),
            np.append(column, np.full(num_texts, _FEATURES - 1)),
            np.append(np.sqrt(counts / self.sizes[row]), np.ones(num_texts)),
        )


@dataclass(frozen=True)
class QualityModel:
    """The label model fitted to the ``LABELLERS``, and the weights of the linear model trained on its soft labels."""

    labellers: LabelModel
    weights: np.ndarray

    def quality(self, text: str = "text") -> Column:
        """Return the probability that a text is good, or 0 if it has no words."""

        def score_chunk(texts: pa.Array) -> np.ndarray:
            words = _ShapedWords.of(texts)
            return sigmoid(words.features().times(self.weights)) * (words.sizes > 0)

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([score_chunk(chunk) for chunk in chunk_by_bytes(texts)])
            )

        return arrow_udf(score, "double")(sanitize_text(text))


def _apply_labelling_functions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_by_bytes(batch["text"]):
            yield pa.record_batch(
                dict(zip(LABELLERS, _ShapedWords.of(texts).votes().T))
            )


def _fit_fold(label_model: LabelModel, texts: pa.Array) -> np.ndarray:
    entries, labels, num_rows = [], [], 0
    for chunk in chunk_by_bytes(texts):
        words = _ShapedWords.of(chunk)
        _, row, column, value = words.features()
        entries.append((row + num_rows, column, value))
        labels.append(label_model.posterior(words.votes()))
        num_rows += len(chunk)
    features = SparseRows((num_rows, _FEATURES), *map(np.concatenate, zip(*entries)))
    return fit_logistic(features, np.concatenate(labels), _RIDGE)


@discarding_steps()
def fit_quality_model(
    docs: DataFrame, text: str = "text", max_texts: int = TRAINING_TEXTS
) -> QualityModel:
    """Fit the label model on all documents, and the linear model on up to ``max_texts`` distinct texts."""
    texts = docs.select(sanitize_text(text).alias("text"))
    votes = texts.mapInArrow(
        _apply_labelling_functions, ", ".join(f"{name} bigint" for name in LABELLERS)
    )
    counts = np.array(
        sorted(votes.groupBy(*LABELLERS).count().collect()), np.int64
    ).reshape(-1, len(LABELLERS) + 1)
    label_model = fit_label_model(counts[:, :-1], counts[:, -1])
    num_docs = max(int(counts[:, -1].sum()), 1)

    def fit(fold: pa.Table) -> pa.Table:
        weights = _fit_fold(label_model, fold["text"].combine_chunks())
        return pa.table({"feature": np.arange(_FEATURES), "weight": weights})

    sample = sample_texts(
        texts.withColumn("label", lit("all")), {"all": num_docs}, max_texts
    )
    num_folds = math.ceil(min(num_docs, max_texts) / FOLD_TEXTS)
    fitted = sample.groupBy(pmod(F.hash("text"), lit(num_folds))).applyInArrow(
        fit, "feature bigint, weight double"
    )
    averaged = fitted.groupBy("feature").agg(avg("weight").alias("weight")).toArrow()
    weights = np.zeros(_FEATURES)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 and a ``kept`` flag for scores of at least ``min_quality``.

    No rows are dropped. The score depends only on the full text, so identical texts get the same score regardless of
    id. A text that is null or has no words scores 0.
    """
    return docs.withColumn("quality", model.quality(text)).withColumn(
        "kept", F.col("quality") >= min_quality
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a model trained only on the documents."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality", "kept"
    )
