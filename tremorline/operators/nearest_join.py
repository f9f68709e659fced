"""An exact nearest-neighbour join that broadcasts neither side.

Points are bucketed into progressively finer grid cells. Each cell inherits its parent's candidate places and
prunes those that cannot be among the nearest for any point in its bounding box. Each point is then compared
only with the few candidates left in its finest cell, however remote the point is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from tremorline.functions.geometry import sum_of_squares
from tremorline.operators.dedupe import keep_top_n_per_key
from tremorline.operators.sizing import MAX_BROADCAST_ROWS
from tremorline.scratch import materialize

# Each level divides every axis into 2 ** bits cells.
_LEVEL_BITS = (2, 5, 8, 11, 14)


def _cell_id(axes: Sequence[str], extent: float, bits: int) -> Column:
    """Return the point's integer grid cell ID. Points beyond ``extent`` are clamped to the outermost cells."""
    cells_per_axis, cell_id = 1 << bits, lit(0)
    for axis in axes:
        scaled = (col(axis) / extent + 1) * (cells_per_axis / 2)
        cell_id = cell_id * cells_per_axis + floor(
            least(greatest(scaled, lit(0)), lit(cells_per_axis - 1))
        )
    return cell_id


def _prune_candidates(candidates: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Keep places whose minimum distance to a cell's bounding box is at most the k-th smallest maximum distance."""
    to_low = [col(f"low_{axis}") - col(f"place.{axis}") for axis in axes]
    to_high = [col(f"place.{axis}") - col(f"high_{axis}") for axis in axes]
    distances = candidates.select(
        "cell",
        "place",
        sum_of_squares(
            [greatest(a, b, lit(0.0)) for a, b in zip(to_low, to_high)]
        ).alias("least"),
        sum_of_squares([least(a, b) for a, b in zip(to_low, to_high)]).alias("most"),
    )
    bounds = (
        keep_top_n_per_key(distances, ["cell"], ["most"], k)
        .groupBy("cell")
        .agg(F.max("most").alias("bound"))
    )
    within_bound = distances.join(bounds, "cell").filter(col("least") <= col("bound"))
    return materialize(within_bound.select(col("cell").alias("parent"), "place"))


def nearest_join(
    points: DataFrame, places: DataFrame, extent: float, k: int
) -> DataFrame:
    """Return each distinct point with ``nearest``, its ``k`` nearest places as (squared_distance, place_id, cc).

    Every column of ``points`` must be a finite coordinate, mostly within ``extent`` of zero. ``places`` must have
    the same coordinate columns, plus ``place_id`` and ``cc``.
    """
    axes = points.columns
    points = materialize(points.distinct())
    bbox_aggs = [F.min(axis).alias(f"low_{axis}") for axis in axes]
    bbox_aggs += [F.max(axis).alias(f"high_{axis}") for axis in axes]

    top_cells = sequence(
        lit(0), lit((1 << _LEVEL_BITS[0] * len(axes)) - 1).cast("bigint")
    )
    candidates = places.select(
        explode(top_cells).alias("parent"), struct(*places.columns).alias("place")
    )
    for parent_bits, bits in zip(_LEVEL_BITS[:1] + _LEVEL_BITS, _LEVEL_BITS):
        cells = [
            _cell_id(axes, extent, parent_bits).alias("parent"),
            _cell_id(axes, extent, bits).alias("cell"),
        ]
        boxes = points.select(*cells, *axes).groupBy("parent", "cell").agg(*bbox_aggs)
        if 1 << bits * len(axes) <= MAX_BROADCAST_ROWS:
            # Coarse levels have too few join keys to spread places across tasks, and few enough boxes to broadcast.
            boxes = broadcast(boxes)
        candidates = _prune_candidates(candidates.join(boxes, "parent"), axes, k)

    squared_distance = sum_of_squares(
        [col(axis) - col(f"place.{axis}") for axis in axes]
    )
    match = struct(
        squared_distance.alias("squared_distance"), "place.place_id", "place.cc"
    )
    keyed_points = points.withColumn("parent", _cell_id(axes, extent, _LEVEL_BITS[-1]))
    matches = keyed_points.join(candidates, "parent").select(
        *axes, match.alias("match")
    )
    nearest = keep_top_n_per_key(matches, axes, ["match"], k)
    return nearest.groupBy(*axes).agg(
        sort_array(collect_list("match")).alias("nearest")
    )
