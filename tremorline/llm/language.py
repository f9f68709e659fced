"""Language identification for text that may mix languages.

Each word's candidate languages are filtered by script and then scored on character n-grams. Viterbi decoding labels
the words to maximize the total score minus a penalty for each language switch. Consecutive words with the same label
form a span.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, crc32, lit, struct, when

from tremorline.llm.arrays import (
    MAX_CHUNK_BYTES,
    Words,
    changes,
    lengths_to_offsets,
    segment_ids,
    chunk_by_bytes,
    segment_sums,
)
from tremorline.llm.corpus import (
    label_counts,
    labelled_texts,
    read_documents,
    sanitize_text,
    sample_texts,
    with_struct_fields,
)
from tremorline.scratch import discarding_steps

UNDETERMINED = "und"
# In nats. For scale, a five-letter word favours its language by a margin of about eight.
SWITCH_PENALTY = 20.0
MIN_SCORE = 0.5
MAX_TRAINING_TEXTS = 4000
MAX_LANGUAGES = 256

# Unicode ranges for each script. Letters outside these ranges share a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(SCRIPT_RANGES)
# A language is considered to use a script if it accounts for at least this fraction of the language's letters.
_MIN_SCRIPT_SHARE = 0.01
_HASH_BITS = 16
_HASH_BUCKETS = 1 << _HASH_BITS
_NUM_NGRAM_SIZES = 3
# Weight of the cross-language mean when smoothing n-gram frequencies, which limits the influence of any single n-gram.
_SMOOTHING_WEIGHT = 0.1

_PREDICTION_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start bigint, end bigint, lang string>>>"


def _has_letter(text: str) -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def _build_script_table() -> np.ndarray:
    """Build a lookup from code point to script bit flag for letters and each script's marks. All others map to 0."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    table = is_letter.astype(np.uint32) << _OTHER_SCRIPT
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        code_points = np.concatenate(
            [np.arange(first, last + 1) for first, last in ranges]
        )
        marks = [
            cp
            for cp in code_points[~is_letter[code_points]]
            if unicodedata.category(chr(cp)).startswith("M")
        ]
        table[code_points[is_letter[code_points]]] = table[marks] = 1 << script
    return table


def _extract_letter_features(
    vocabulary: pa.Array, script_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return word offsets into the letter arrays, each letter's script, and the hash buckets of its n-grams."""
    lowercased = pc.utf8_lower(vocabulary)
    joined_words = f" {' '.join(lowercased.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
    scripts = script_table[code_points]
    positions = np.flatnonzero(scripts)
    # Treat every non-letter as a word boundary.
    code_points = code_points * (scripts != 0)
    ngram_hash, ngram_buckets = np.uint32(0), []
    for shift in (0, -1, 1):
        ngram_hash = (
            ngram_hash + code_points[positions + shift] + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        ngram_buckets.append(ngram_hash >> 32 - _HASH_BITS)
    return (
        np.searchsorted(
            positions, lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        ),
        scripts[positions],
        ngram_buckets,
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each word, given one row of scores per word and each text's offset into those rows.

    Decoding is vectorized across texts, one word per step. Texts are sorted longest first, so the active ones always
    form a contiguous slice.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    text_ids = segment_ids(lengths)
    step = np.arange(len(text_ids)) - offsets[text_ids]
    step_offsets = lengths_to_offsets(np.bincount(step))
    packed_indices = step_offsets[step] + length_rank[text_ids]
    step_bounds = list(pairwise(step_offsets.tolist()))

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty(scores.shape[::-1], np.float32)
    path_scores[:, packed_indices] = scores.T
    prev_scores = np.zeros((len(path_scores), len(lengths)), np.float32)
    for start, end in step_bounds:
        step_scores = path_scores[:, start:end]
        step_scores += np.maximum(prev_scores[:, : end - start], -penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -penalty
    indices = np.arange(len(text_ids))
    for (start, end), (prev_start, _) in pairwise(reversed(step_bounds)):
        step_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            step_labels,
            where=keeps_label[step_labels, indices[prev_slice]],
        )
    return labels[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """A script bitmask and a column of hashed n-gram log frequencies for each language."""

    languages: list[str]
    scripts: np.ndarray
    log_frequencies: np.ndarray

    def _word_scores(
        self, vocabulary: pa.Array, script_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's scores (shifted so the best is 0), letter count, and whether any language is a candidate."""
        offsets, scripts, ngram_buckets = _extract_letter_features(
            vocabulary, script_table
        )
        letter_counts = np.diff(offsets)
        script_masks = np.zeros(len(vocabulary), np.uint32)
        script_masks[letter_counts > 0] = np.bitwise_or.reduceat(
            scripts, offsets[:-1][letter_counts > 0]
        )
        candidates = (script_masks[:, None] & self.scripts) != 0
        has_candidate = candidates.any(axis=1)
        scores = (
            segment_sums(
                sum(
                    self.log_frequencies.take(buckets, axis=0)
                    for buckets in ngram_buckets
                ),
                offsets,
            )
            / _NUM_NGRAM_SIZES
        )
        scores[~candidates] = -np.inf
        scores[~has_candidate] = 0
        return scores - scores.max(axis=1, keepdims=True), letter_counts, has_candidate

    def _judge(
        self, texts: pa.Array, script_table: np.ndarray, penalty: float
    ) -> pa.Array:
        words = Words.of(texts)
        language_names = pa.array([*self.languages, UNDETERMINED])
        vocabulary, word_ids = words.vocabulary()
        scores, letter_counts, has_candidate = self._word_scores(
            vocabulary, script_table
        )
        alpha_indices = np.flatnonzero(letter_counts[word_ids])
        word_ids = word_ids[alpha_indices]
        offsets = np.searchsorted(alpha_indices, words.offsets)
        scores = scores.take(word_ids, axis=0)
        text_ids = segment_ids(np.diff(offsets))
        labels = viterbi(scores, offsets, penalty)

        span_offsets = np.append(np.flatnonzero(changes(text_ids, labels)), len(labels))
        span_text_ids = text_ids[span_offsets[:-1]]
        span_labels = labels[span_offsets[:-1]]
        start, end = words.extents(
            span_text_ids,
            alpha_indices[span_offsets[:-1]],
            alpha_indices[span_offsets[1:] - 1],
        )
        spans = pa.StructArray.from_arrays(
            [start, end, language_names.take(span_labels)], ["start", "end", "lang"]
        )

        coverage, log_likelihoods = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(
            coverage,
            (span_text_ids, span_labels),
            segment_sums((letter_counts * has_candidate)[word_ids], span_offsets),
        )
        dominant_labels = coverage.argmax(axis=1)
        total_letters = segment_sums(letter_counts[word_ids], offsets)
        is_dominant = span_labels == dominant_labels[span_text_ids]
        np.add.at(
            log_likelihoods,
            span_text_ids[is_dominant],
            segment_sums(scores, span_offsets)[is_dominant],
        )
        confidence = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        prediction = {
            "lang_pred": language_names.take(
                np.where(total_letters > 0, dominant_labels, len(self.languages))
            ),
            "score": coverage.max(axis=1) / np.maximum(total_letters, 1) * confidence,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(span_text_ids, np.arange(len(texts) + 1)), spans
            ),
        }
        return pa.record_batch(prediction).to_struct_array()

    def prediction(
        self, text: str = "text", switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``spans``, as described in ``identify_languages``."""
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_SCHEMA)
        chunk_bytes = min(MAX_CHUNK_BYTES, 8 * MAX_CHUNK_BYTES // len(self.languages))

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            script_table = _build_script_table()
            for texts in batches:
                chunks = chunk_by_bytes(texts, chunk_bytes)
                yield pa.concat_arrays(
                    [
                        self._judge(chunk, script_table, switch_penalty)
                        for chunk in chunks
                    ]
                )

        # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
        predict_udf = arrow_udf(
            predict_batches, _PREDICTION_SCHEMA
        ).asNondeterministic()
        return predict_udf(when(_has_letter(text), sanitize_text(text)).otherwise(""))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per label: n-grams in the first ``_HASH_BUCKETS`` slots, then letters per script."""
    script_table, totals = _build_script_table(), {}
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            counts = totals.setdefault(
                label, np.zeros(_HASH_BUCKETS + _OTHER_SCRIPT + 1)
            )
            for texts in chunk_by_bytes(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                vocabulary, word_ids = Words.of(texts).vocabulary()
                offsets, scripts, ngram_buckets = _extract_letter_features(
                    vocabulary, script_table
                )
                occurrences = np.repeat(np.bincount(word_ids), np.diff(offsets))
                for feature_ids in (
                    *ngram_buckets,
                    _HASH_BUCKETS + np.bitwise_count(scripts - 1).astype(np.int64),
                ):
                    counts += np.bincount(feature_ids, occurrences, len(counts))
    for label, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(nonzero)),
                "slot": nonzero,
                "count": counts[nonzero],
            }
        )


@discarding_steps()
def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_texts: int = MAX_TRAINING_TEXTS,
) -> LanguageModel:
    """Fit a model on up to ``max_texts`` distinct texts per language. Rows with a null label are ignored."""
    labelled = labelled_texts(docs, label, text)
    sizes = label_counts(labelled, MAX_LANGUAGES)
    sample = sample_texts(labelled, sizes, max_texts)
    features = sample.mapInArrow(
        _count_features, "label string, slot bigint, count double"
    )
    totals = (
        features.groupBy("label", "slot").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((_HASH_BUCKETS + _OTHER_SCRIPT + 1, len(sizes)))
    label_indices = pc.index_in(totals["label"], pa.array(list(sizes), pa.string()))
    counts[totals["slot"].to_numpy(), label_indices.to_numpy()] = totals[
        "count"
    ].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_HASH_BUCKETS])
    )
    pooled_freqs = ngram_freqs.sum(axis=1, keepdims=True) / max(len(sizes), 1) + 1e-9
    script_masks = (script_freqs >= _MIN_SCRIPT_SHARE).T @ (
        1 << np.arange(len(script_freqs))
    )
    smoothed_freqs = (
        1 - _SMOOTHING_WEIGHT
    ) * ngram_freqs + _SMOOTHING_WEIGHT * pooled_freqs
    return LanguageModel(
        list(sizes),
        script_masks.astype(np.uint32),
        np.log(smoothed_freqs).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``spans`` (``start``, exclusive ``end`` in code points, and ``lang``), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language whose spans cover the most letters, with ties broken alphabetically. ``score`` is its
    fraction of the letters times its probability given those spans. Null texts and texts without letters get ``und``
    and score 0, as do all texts if the model has no languages. A text written entirely in scripts that no language
    uses gets the first language and score 0. All rows are preserved, and each prediction depends only on its own text.
    """
    return with_struct_fields(
        docs, model.prediction(text, switch_penalty), "lang_pred", "score", "spans"
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the documents scoring at least ``min_score``, unchanged.

    If the model has no languages, return every document that contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter(text))
    return docs.filter(model.prediction(text)["score"] >= min_score)


def held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 25% holdout set excluded from training. Rows with a null id are never held out."""
    return (crc32(col(key).cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, score and spans with a model trained on all but the holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )
