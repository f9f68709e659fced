"""Distributed prefix doubling (Manber and Myers, 1993), discarding unique suffixes (Dementiev et al., 2008).

Every position is first ranked by a short byte prefix. Each later pass pairs a position's rank with the rank at an
increasing offset, sorts the pairs in Spark and reranks them, doubling the prefix length that a rank represents.
Positions are discarded once their rank is unique. Those remaining at the threshold start a repeated substring.

A rank is the leftmost position with the same prefix. Within a repeated passage, position and rank both increase by
one per byte, so rows are run-length encoded: ``length`` positions from ``start``, with ranks starting at ``rank``,
each representing ``copies`` identical occurrences.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from tremorline.llm.arrays import (
    byte_view,
    changes,
    extract_byte_slices,
    lengths_to_offsets,
    segment_ids,
    rebatch_by_group,
)
from tremorline.llm.steps import one_step, settle
from tremorline.llm.winnowing import anchored_runs

# A position is a string id (``name``) followed by this many offset bits. Strings leave headroom for the largest offset.
_OFFSET_BITS = 16
MAX_STRING_BYTES = 3 << 14
# Runs of pairs are split where the first rank crosses a multiple of this, so at most 32,896 distinct runs can overlap.
_TILE = 256
# Skew threshold: an anchor with more distinct pieces than this is too large to compare in one task.
VARIED_PIECES = 20_000
# Pieces overlap, so their tables are the largest and are worth the slower compression codec.
_DENSE = "zstd"

# Maps sorted runs, plus each position's row index and offset within its run, to codes that match for equal prefixes.
Classify = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def _rank_sorted(
    classify: Classify, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-unique segments of each run: ``size`` positions from offset ``step``, with their new ``rank``."""
    for runs in rebatch_by_group(batches, "group"):
        start, length, copies = (
            runs[name].to_numpy() for name in ("start", "length", "copies")
        )
        row = segment_ids(length)
        step = np.arange(len(row)) - lengths_to_offsets(length)[row]
        codes = classify(runs, row, step)
        leftmost = np.full(codes.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(leftmost, codes, start[row] + step)
        rank = leftmost[codes]
        is_repeated = (np.bincount(codes, copies[row]) > 1)[codes]

        splits = np.flatnonzero(changes(row, is_repeated, rank - step))
        splits, size = (
            splits[is_repeated[splits]],
            np.diff(splits, append=len(row))[is_repeated[splits]],
        )
        content = {
            name: runs[name].take(row[splits])
            for name in runs.schema.names
            if name not in ("start", "copies")
        }
        yield pa.record_batch(
            {**content, "step": step[splits], "size": size, "rank": rank[splits]}
        )


def _rerank_runs(runs: DataFrame, classify: Classify) -> DataFrame:
    """Rank materialized runs by content. Positions with equal prefixes must be in runs of the same ``group``.

    Runs are deduplicated by content before sorting, so a passage shared by many texts does not cause task skew.
    """
    content = runs.drop("start", "copies")
    deduplicated = runs.groupBy(*content.columns).agg(
        F.min("start").alias("start"), F.sum("copies").alias("copies")
    )
    sorted_runs = deduplicated.repartition("group").sortWithinPartitions(
        *content.columns
    )
    schema = f"{content.schema.toDDL()}, step bigint, size bigint, rank bigint"
    segments = settle(
        sorted_runs.mapInArrow(partial(_rank_sorted, classify), schema), _DENSE
    )
    return runs.join(segments, content.columns).select(
        (col("start") + col("step")).alias("start"),
        col("size").alias("length"),
        "rank",
        "copies",
    )


def _split_by_anchor(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of positions keyed by anchor, each with the ``piece`` of text that covers their prefixes."""
    for strings in batches:
        data, offsets = byte_view(strings["bytes"])
        string_ids = strings["name"].to_numpy()
        copies = strings["copies"].to_numpy()
        for row, start, length, anchor in anchored_runs(
            data, offsets, width, gram=max(1, width // 3)
        ):
            content = {
                "group": anchor,
                "piece": extract_byte_slices(
                    data, offsets[row] + start, length + width - 1
                ),
            }
            position = (string_ids[row] << _OFFSET_BITS) + start
            yield pa.record_batch(
                {**content, "length": length, "start": position, "copies": copies[row]}
            )


def _classify_bytes(
    width: int, runs: pa.RecordBatch, row: np.ndarray, step: np.ndarray
) -> np.ndarray:
    data, offsets = byte_view(runs["piece"])
    prefixes = pa.py_buffer(sliding_window_view(data, width)[offsets[row] + step])
    return (
        pa.Array.from_buffers(pa.binary(width), len(row), [None, prefixes])
        .dictionary_encode()
        .indices.to_numpy()
    )


def _split_skewed_anchors(pieces: DataFrame, width: int) -> DataFrame:
    """Split anchors with too many distinct pieces into single-position runs, grouped by their full prefix."""
    sample_modulus = max(1, VARIED_PIECES // 100)
    sampled = (
        pieces.filter(xxhash64("piece") % sample_modulus == 0)
        .select("group", "piece")
        .distinct()
    )
    skewed_groups = settle(
        sampled.groupBy("group")
        .count()
        .filter(col("count") * sample_modulus > VARIED_PIECES)
    )
    if skewed_groups.isEmpty():
        return pieces
    steps = explode(sequence(lit(0), col("length") - 1))
    prefix = substring("piece", (col("step") + 1).cast("int"), width)
    exploded = pieces.join(skewed_groups, "group", "left_semi").withColumn(
        "step", steps
    )
    exploded = exploded.select(
        xxhash64(prefix), prefix, lit(1), col("start") + col("step"), "copies"
    )
    return settle(
        pieces.join(skewed_groups, "group", "left_anti").union(exploded), _DENSE
    )


@one_step
def _initial_ranks(strings: DataFrame, width: int) -> DataFrame:
    schema = "group bigint, piece binary, length bigint, start bigint, copies bigint"
    pieces = settle(
        strings.mapInArrow(partial(_split_by_anchor, width), schema), _DENSE
    )
    return _rerank_runs(
        _split_skewed_anchors(pieces, width), partial(_classify_bytes, width)
    )


def _pair_sorted(
    offset: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of rank pairs, encoded as the ``first`` rank and the ``gap`` to the second (constant within a run)."""
    for runs in rebatch_by_group(batches, "name"):
        start, length, rank, copies = (
            runs[name].to_numpy() for name in ("start", "length", "rank", "copies")
        )
        splits = np.flatnonzero(
            changes(start - lengths_to_offsets(length)[:-1], rank - start)
        )
        start, shift, copies = start[splits], (rank - start)[splits], copies[splits]
        end = start + np.add.reduceat(length, splits)

        boundaries = np.sort(np.concatenate([start, end, start - offset, end - offset]))
        low, size = boundaries[:-1], np.diff(boundaries)
        first_run, second_run = (
            np.searchsorted(start, position, "right") - 1
            for position in (low, low + offset)
        )
        is_paired = (
            (size > 0)
            & (first_run >= 0)
            & (low < end[first_run])
            & (low + offset < end[second_run])
        )
        pairs = {
            "gap": offset + shift[second_run] - shift[first_run],
            "first": low + shift[first_run],
        }
        yield pa.record_batch(
            {**pairs, "length": size, "start": low, "copies": copies[first_run]}
        ).filter(is_paired)


def _classify_pairs(
    runs: pa.RecordBatch, row: np.ndarray, step: np.ndarray
) -> np.ndarray:
    tile, tile_offset = np.divmod(runs["first"].to_numpy(), _TILE)
    return (np.cumsum(changes(runs["gap"].to_numpy(), tile)) * _TILE + tile_offset)[
        row
    ] + step


@one_step
def _extend_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Rerank each position by its rank and the rank ``offset`` bytes ahead. A position missing either is unique."""
    by_string = ranks.withColumn("name", shiftright("start", _OFFSET_BITS)).repartition(
        "name"
    )
    schema = "gap bigint, first bigint, length bigint, start bigint, copies bigint"
    pairs = by_string.sortWithinPartitions("start").mapInArrow(
        partial(_pair_sorted, offset), schema
    )

    first = col("first")
    end = col("first") + col("length")
    tile = col("tile")
    low = greatest(first, tile)
    high = least(end, tile + _TILE)
    tiled = pairs.withColumn(
        "tile", explode(sequence(first - first % _TILE, end - 1, lit(_TILE)))
    ).select(
        xxhash64("gap", tile).alias("group"),
        "gap",
        low.alias("first"),
        (high - low).alias("length"),
        (col("start") + (low - first)).alias("start"),
        "copies",
    )
    return _rerank_runs(settle(tiled), _classify_pairs)


def find_repeated_prefixes(
    strings: DataFrame, threshold: int, first_width: int
) -> DataFrame:
    """Return position ranges with a repeated ``threshold``-byte prefix, as ``name``, ``start`` and exclusive ``end``.

    ``strings`` has one row per ``name``, a non-negative integer below 2**47, with up to ``MAX_STRING_BYTES`` ``bytes``
    and an occurrence count in ``copies``. The first pass compares ``first_width`` bytes.
    """
    width = min(first_width, threshold)
    ranks = _initial_ranks(strings, width)
    while width < threshold and not ranks.isEmpty():
        offset = min(width, threshold - width)
        ranks = _extend_ranks(ranks, offset)
        width = width + offset
    start = col("start") % (1 << _OFFSET_BITS)
    string_id = shiftright("start", _OFFSET_BITS)
    return ranks.select(
        string_id.alias("name"),
        start.alias("start"),
        (start + col("length")).alias("end"),
    )
