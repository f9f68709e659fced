"""Greedy declustering: from the strongest event down, each is a main shock unless one already selected is in range.

Space and time are partitioned into blocks that are processed in parallel. Each block includes a halo of events just
outside it and defers any decision that depends on them. The next pass retries unresolved events in larger blocks.
"""

from datetime import timedelta
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct

from tremorline.functions.geometry import AXES, chord_length
from tremorline.functions.instants import duration_micros
from tremorline.operators.dedupe import keep_top_n_per_key
from tremorline.operators.proximity import (
    POINT_COLUMNS,
    REBALANCE_ONLY,
    SearchRange,
    near_pairs,
)
from tremorline.scratch import materialize
from tremorline.seismicity.catalogue import build_catalogue, precedence_key
from tremorline.sources.dataset import read_silver

DECLUSTER_RANGE = SearchRange(
    km=50, before=timedelta(days=10), after=timedelta(days=10)
)
MIN_MAG = 3
# Top-ranked events processed per block in each pass. Up to this limit, Spark applies the top-N before the shuffle.
TOP_COUNT = 1000
# Initial block width, as a multiple of the search range.
_INITIAL_BLOCK_WIDTH = 32
_BLOCK_GROWTH_FACTOR = 4
_PRECEDENCE_ORDER = [("mag", "descending"), ("t", "ascending"), ("id", "ascending")]


def _explode_to_blocks(
    events: DataFrame, search_range: SearchRange, block_width: int
) -> DataFrame:
    """Replicate each event to every ``block`` its search range overlaps. ``own`` flags the block containing it."""
    exploded = events
    cell_columns = [f"cell_{axis}" for axis in POINT_COLUMNS]
    own_conditions = []
    for axis, cell_column in zip(POINT_COLUMNS, cell_columns):
        cell_size = float(block_width) * (
            duration_micros(search_range.after)
            if axis == "t"
            else chord_length(search_range.km)
        )
        first_cell, last_cell, own_cell = (
            floor(value / cell_size + 0.5)
            for value in (*search_range.span(axis), col(axis))
        )
        exploded = exploded.withColumn(
            cell_column, explode(sequence(first_cell, last_cell))
        )
        own_conditions.append(col(cell_column) == own_cell)
    return exploded.select(
        *events.columns,
        struct(*cell_columns).alias("block"),
        reduce(and_, own_conditions).alias("own"),
    )


def _find_confirmed_main_shocks(
    unresolved: DataFrame, search_range: SearchRange, block_width: int, top_count: int
) -> DataFrame:
    """Return the main shocks that can be confirmed within a block. ``full`` flags blocks that reached ``top_count``."""
    squared_chord = chord_length(search_range.km) ** 2
    window_micros = duration_micros(search_range.after)
    columns = unresolved.columns

    def select_main_shocks(block: pa.Table) -> pa.Table:
        block = block.sort_by("t")
        times = block["t"].to_numpy()
        in_own_block = block["own"].to_numpy()
        positions = np.column_stack([block[axis] for axis in AXES])
        starts = times.searchsorted(times - window_micros)
        ends = times.searchsorted(times + window_micros, side="right")
        is_dependent, is_deferred, is_main = np.zeros((3, len(block)), dtype=bool)
        for index in pc.sort_indices(block, _PRECEDENCE_ORDER).to_numpy():
            if not is_dependent[index]:
                is_main[index] = in_own_block[index] and not is_deferred[index]
                time_window = slice(starts[index], ends[index])
                mask = is_dependent if is_main[index] else is_deferred
                mask[time_window] |= (
                    (positions[time_window] - positions[index]) ** 2
                ).sum(axis=1) <= squared_chord
        main_shocks = block.select(columns).filter(is_main)
        return main_shocks.append_column(
            "full", pa.repeat(len(block) == top_count, len(main_shocks))
        )

    top_events = keep_top_n_per_key(
        _explode_to_blocks(unresolved, search_range, block_width),
        ["block"],
        [precedence_key()],
        top_count,
    )
    return top_events.groupBy("block").applyInArrow(
        select_main_shocks, f"{unresolved.schema.toDDL()}, full boolean"
    )


def decluster(
    events: DataFrame,
    search_range: SearchRange = DECLUSTER_RANGE,
    top_count: int = TOP_COUNT,
) -> DataFrame:
    """Label each event with ``is_main`` and ``main_id``, the top-ranked main shock within range."""
    events = events.select("id", "mag", *POINT_COLUMNS)
    unresolved = events
    main_shocks = events.limit(0)
    block_width = _INITIAL_BLOCK_WIDTH
    while not unresolved.isEmpty():
        confirmed = materialize(
            _find_confirmed_main_shocks(
                unresolved, search_range, block_width, top_count
            )
        )
        resolved_ids = near_pairs(
            confirmed, unresolved, search_range, crowding=REBALANCE_ONLY
        ).select(col("near_id").alias("id"))
        unresolved = materialize(unresolved.join(resolved_ids, "id", "left_anti"))
        main_shocks = main_shocks.union(confirmed.drop("full"))
        if confirmed.filter("full").isEmpty():
            block_width *= _BLOCK_GROWTH_FACTOR

    pairs = near_pairs(main_shocks, events, search_range, crowding=REBALANCE_ONLY)
    assignments = (
        pairs.groupBy("near_id")
        .agg(F.min(precedence_key())["id"])
        .toDF("id", "main_id")
    )
    return assignments.select(
        "id", (col("id") == col("main_id")).alias("is_main"), "main_id"
    )


def declustered_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored events of magnitude 3 or more as main shocks or their dependents within 50 km and 10 days."""
    return decluster(build_catalogue(read_silver(spark, data_dir), MIN_MAG))
