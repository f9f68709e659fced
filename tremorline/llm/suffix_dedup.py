"""Exact substring deduplication (Lee et al., "Deduplicating training data", 2022).

``prefix_doubling`` determines every removal by comparing bytes and ranks. Two lossless optimizations prune most of its
input: a suffix with a unique anchor is known to be unique, and identical segments are ranked once, along with their
occurrence count. Hash collisions only add candidates to rank and never change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    first,
    inline,
    sha2,
    size,
    xxhash64,
)

from tremorline.llm.arrays import byte_view, changes
from tremorline.llm.corpus import (
    join_lookup,
    read_documents,
    sanitize_text,
    text_bytes,
    text_digest,
)
from tremorline.llm.naming import with_surrogate_keys
from tremorline.llm.prefix_doubling import MAX_STRING_BYTES, find_repeated_prefixes
from tremorline.llm.spans import merge_spans, replace_spans
from tremorline.llm.steps import one_step, settle
from tremorline.llm.winnowing import MAX_WIDTH, anchored_runs

MIN_BYTES = 200
FIRST_WIDTH = 64


def _list_anchors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an ``anchor``, with its occurrence count within the run as ``times``."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        for row, start, length, anchor in anchored_runs(
            *byte_view(batch["bytes"]), width, gram=(width + 1) // 2
        ):
            first_idx = np.flatnonzero(changes(row, anchor))
            windows = {
                "start": start[first_idx],
                "end": start[first_idx] + np.add.reduceat(length, first_idx),
            }
            counts = np.diff(first_idx, append=len(row))
            yield pa.record_batch(
                {
                    "key": keys[row[first_idx]],
                    **windows,
                    "anchor": anchor[first_idx],
                    "times": counts,
                }
            )


@one_step
def _find_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return, per text ``key``, the ``spans`` of start offsets of windows whose anchor occurs more than once."""
    schema = "key bigint, start bigint, end bigint, anchor bigint, times bigint"
    anchors_df = settle(
        texts.select("key", "bytes").mapInArrow(partial(_list_anchors, width), schema)
    )
    counts_df = anchors_df.groupBy("anchor").agg(F.sum("times").alias("times"))
    repeated_df = settle(counts_df.filter(F.col("times") > 1).select("anchor"))
    return merge_spans(anchors_df.join(repeated_df, "anchor", "left_semi"))


def _extract_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of the candidate windows as bounded-size segments. Each window belongs to exactly one."""
    max_windows = MAX_STRING_BYTES - width + 1
    for batch in batches:
        data, bounds = byte_view(batch["bytes"])
        row_indices, offsets, segments = [], [], []
        for row, spans in enumerate(batch["spans"].to_pylist()):
            text = data[bounds[row] : bounds[row + 1]]
            for span in spans:
                for offset in range(span["start"], span["end"], max_windows):
                    row_indices.append(row)
                    offsets.append(offset)
                    segments.append(
                        text[
                            offset : min(offset + max_windows, span["end"]) + width - 1
                        ].tobytes()
                    )
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_indices),
                "offset": offsets,
                "bytes": segments,
            }
        )


@one_step
def _find_candidate_segments(docs: DataFrame, text: str, width: int) -> DataFrame:
    """Return each candidate segment's ``bytes``, surrogate key (``name``), source text ``digest`` and ``offset``."""
    df = docs.select(text_bytes(text).alias("bytes")).withColumn(
        "key", xxhash64("bytes")
    )
    matched_df = df.join(_find_candidate_windows(df, width), "key").withColumn(
        "digest", text_digest("bytes")
    )
    segments_df = matched_df.mapInArrow(
        partial(_extract_segments, width), "digest binary, offset bigint, bytes binary"
    )
    return with_surrogate_keys(settle(segments_df), "bytes")


@one_step
def _repeated_spans(
    docs: DataFrame, text: str, min_bytes: int, first_width: int
) -> DataFrame:
    """Return the byte ``spans`` to remove from each affected text, with the text's digest as ``key``."""
    segments_df = _find_candidate_segments(docs, text, min_bytes)
    distinct_df = segments_df.groupBy("name").agg(
        first("bytes").alias("bytes"), count("*").alias("copies")
    )
    repeats_df = find_repeated_prefixes(
        distinct_df, min_bytes, first_width
    ).withColumnRenamed("name", "key")
    spans_df = settle(
        merge_spans(repeats_df.withColumn("end", F.col("end") + (min_bytes - 1))).toDF(
            "name", "spans"
        )
    )
    exploded_df = segments_df.join(spans_df, "name").select(
        F.col("digest").alias("key"), "offset", inline("spans")
    )
    return merge_spans(
        exploded_df.withColumns(
            {col: F.col(col) + F.col("offset") for col in ("start", "end")}
        )
    )


def remove_repeated_spans(
    docs: DataFrame,
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    first_width: int = FIRST_WIDTH,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed``, the maximal removed spans as ``start`` and exclusive ``end``; ``kept_bytes``, the remaining
    bytes; and ``kept_text``, those bytes decoded with any partial character replaced by U+FFFD.

    All occurrences are removed, including overlapping ones within a text; matches never cross text boundaries.
    All rows are kept and ids are ignored, so a duplicate row counts as duplicate text. Null text is treated as empty,
    and text shorter than ``min_bytes`` is unchanged. ``first_width`` affects only performance, not the result.
    """
    if not 1 <= min_bytes <= MAX_WIDTH or first_width < 1:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_WIDTH}, and first_width positive."
        )
    spans_df = _repeated_spans(docs, text, min_bytes, first_width).toDF(
        "key", "removed"
    )
    joined_df = join_lookup(docs, text_digest(text), spans_df).withColumn(
        "removed", coalesce("removed", array())
    )
    cleaned_df = joined_df.withColumn(
        "kept_bytes", replace_spans(text_bytes(text), F.col("removed"), b"")
    )
    return cleaned_df.withColumn("kept_text", sanitize_text("kept_bytes"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of at least 200 bytes, and a digest of what remains."""
    total_size, kept_size = (
        F.length(col).cast("bigint") for col in (text_bytes("text"), "kept_bytes")
    )
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        total_size.alias("n_bytes"),
        (total_size - kept_size).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
