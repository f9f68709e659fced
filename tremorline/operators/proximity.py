"""A spatiotemporal range join with skew handling.

Space and time are partitioned into tiles somewhat larger than the search range, and each probe is joined only to
the targets in the tiles its range overlaps. Skewed tiles are split recursively until no join key is too expensive.
A probe skips any cell whose bounding box rules out a match, and may match a cell as a single aggregated row when
all of its targets match.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tremorline.functions.geometry import (
    AXES,
    chord_length,
    great_circle_km,
    sum_of_squares,
    unit_vector,
)
from tremorline.functions.instants import epoch_micros, floor_div, duration_micros
from tremorline.scratch import materialize

POINT_COLUMNS = (*AXES, "t")
# A predicate on a probe and a bounding box, given getters for a column's minimum and maximum within the box.
BoxPredicate = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]

# Tile width as a multiple of the search radius, chosen so that most probes overlap only a few tiles.
_TILE_WIDTH = 6
# The spacing between adjacent doubles in a unit vector. Cells never need to be narrower than this.
_FINEST_WIDTH = 2.0**-53


def with_point(events: DataFrame) -> DataFrame:
    """Add the position as a unit vector ``x``, ``y``, ``z`` and the time as ``t``, in microseconds."""
    return events.select("*", *unit_vector(), epoch_micros(col("time")).alias("t"))


def _prefixed_column_getter(prefix: str) -> Callable[[str], Column]:
    return lambda name: col(f"{prefix}_{name}")


_low = _prefixed_column_getter("low")
_high = _prefixed_column_getter("high")
_near = _prefixed_column_getter("near")


def pair_distance_km() -> Column:
    """Return the great-circle distance between the two points of a pair, in kilometres."""
    return great_circle_km([col(axis) for axis in AXES], [_near(axis) for axis in AXES])


@dataclass(frozen=True)
class SearchRange:
    """The maximum surface distance and time offsets from a probe to a target. Bounds are inclusive.

    ``coarseness`` enlarges the tiles, which reduces shuffling when few targets are ever in range.
    """

    km: float
    before: timedelta = timedelta(0)
    after: timedelta = timedelta(0)
    coarseness: int = 1

    def clique(self) -> Column:
        """Return a grid cell small enough that any two of its points are within ``km`` and ``after`` of each other."""
        # A cube's diagonal is sqrt(3) times its side, rounded up here.
        side = chord_length(self.km) / 1.733
        cells = [floor(col(axis) / side).alias(axis) for axis in AXES]
        return struct(
            *cells, floor_div(col("t"), duration_micros(self.after)).alias("t")
        )

    def cell(self, axis: str, value: Column, splits: int = 1) -> Column:
        """Return the cell index of ``value`` along ``axis``, with each tile divided into ``splits`` cells."""
        width = self.width(axis, splits)
        return floor_div(value, width) if axis == "t" else floor(value / width)

    def width(self, axis: str, splits: int = 1) -> float:
        """Return the tile width along ``axis`` divided by ``splits``, but no less than the axis's resolution."""
        if axis == "t":
            return max(
                self.coarseness * duration_micros(self.before + self.after) // splits, 1
            )
        return max(
            self.coarseness * _TILE_WIDTH * chord_length(self.km) / splits,
            _FINEST_WIDTH,
        )

    def tile(self, get_column: Callable[[str], Column] = col) -> Column:
        """Return the join key of the tile containing a point."""
        return xxhash64(*(self.cell(axis, get_column(axis)) for axis in POINT_COLUMNS))

    def span(self, axis: str) -> tuple[Column, Column]:
        """Return the lower and upper bounds of a probe's search range along ``axis``."""
        backward, forward = (
            (duration_micros(self.before), duration_micros(self.after))
            if axis == "t"
            else (chord_length(self.km),) * 2
        )
        return col(axis) - backward, col(axis) + forward

    def touches(
        self, low: Callable[[str], Column], high: Callable[[str], Column]
    ) -> Column:
        """Check whether the search range intersects a bounding box."""
        earliest, latest = self.span("t")
        gaps = [
            greatest(low(axis) - col(axis), col(axis) - high(axis), lit(0.0))
            for axis in AXES
        ]
        return (
            (high("t") >= earliest)
            & (low("t") <= latest)
            & (sum_of_squares(gaps) <= chord_length(self.km) ** 2)
        )

    def holds(
        self, low: Callable[[str], Column], high: Callable[[str], Column]
    ) -> Column:
        """Check whether the search range fully contains a bounding box."""
        return self.touches(high, low)


@dataclass(frozen=True)
class JoinCondition:
    """An additional join predicate, expressed on a box's bounds for the point columns and the ``ranged`` columns.

    ``possible`` checks whether any target in a box can match. A single target is a degenerate box, for which it is the
    exact condition. When ``certain`` is true, a box may be returned as one aggregated row with its maximum values.
    Targets that differ in ``apart`` go to separate cells when a tile is split.
    """

    ranged: Sequence[str] = ()
    possible: BoxPredicate = lambda low, high: lit(True)
    certain: BoxPredicate | None = None
    apart: Sequence[Column] = ()


@dataclass(frozen=True)
class SkewConfig:
    """Thresholds for splitting skewed boxes, and the split factors for time and for each spatial axis.

    A box is skewed if it has more than ``targets`` targets and more than ``pairs`` probe-target pairs.
    Splitting stops once the skewed boxes total at most ``last_pairs`` pairs, about one second of work.
    """

    targets: int = 256
    pairs: int = 250_000
    last_pairs: int = 50_000_000
    space_parts: int = 2
    time_parts: int = 16

    def divisions(self, search_range: SearchRange) -> Iterator[dict[str, int]]:
        """Yield the number of cells per tile along each axis at each split level, until no axis gets finer."""
        splits = dict.fromkeys(POINT_COLUMNS, 1)
        while True:
            next_splits = {
                axis: splits[axis]
                * (self.time_parts if axis == "t" else self.space_parts)
                for axis in POINT_COLUMNS
            }
            if all(
                search_range.width(axis, next_splits[axis])
                == search_range.width(axis, splits[axis])
                for axis in POINT_COLUMNS
            ):
                return
            yield (splits := next_splits)


# When most pairs in range match, splitting prunes little and only spreads a tile across tasks.
REBALANCE_ONLY = SkewConfig(targets=10_000, pairs=10_000_000, space_parts=8)


def _explode_probes_to_tiles(probes: DataFrame, search_range: SearchRange) -> DataFrame:
    exploded = probes
    for axis in POINT_COLUMNS:
        first, last = (
            search_range.cell(axis, bound) for bound in search_range.span(axis)
        )
        exploded = exploded.withColumn(f"cell_{axis}", explode(sequence(first, last)))
    return exploded.select(
        *probes.columns,
        xxhash64(*(f"cell_{axis}" for axis in POINT_COLUMNS)).alias("box"),
    )


def _select_boxes_to_split(
    dense_boxes: DataFrame, keyed_probes: DataFrame, crowding: SkewConfig
) -> DataFrame | None:
    """Return the dense boxes that are skewed, or None if comparing all their pairs is faster than splitting."""
    pair_count = (col("count").cast("double") * col("near_count")).alias("pairs")
    pairs_per_box = (
        keyed_probes.groupBy("box")
        .count()
        .join(dense_boxes, "box")
        .select("box", pair_count)
    )
    skewed_boxes = materialize(pairs_per_box.filter(col("pairs") > crowding.pairs))
    total_pairs = skewed_boxes.agg(zeroifnull(F.sum("pairs"))).first()[0]
    return skewed_boxes.select("box") if total_pairs > crowding.last_pairs else None


def near_pairs(
    probes: DataFrame,
    targets: DataFrame,
    search_range: SearchRange,
    condition: JoinCondition = JoinCondition(),
    crowding: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Join each probe to every matching target in range, prefixing the target columns with ``near_``.

    Both inputs need the columns added by ``with_point`` and are scanned several times. ``near_count`` is the number
    of targets that an output row represents.
    """
    bounded_cols = (*POINT_COLUMNS, *condition.ranged)
    bbox_aggs = [count("*").alias("near_count")]
    bbox_aggs += [F.min(_near(name)).alias(f"low_{name}") for name in bounded_cols]
    bbox_aggs += [F.max(_near(name)).alias(f"high_{name}") for name in bounded_cols]
    is_dense = col("near_count") > crowding.targets
    is_splittable = reduce(or_, (_low(axis) < _high(axis) for axis in POINT_COLUMNS))
    may_match = condition.possible(_low, _high) & search_range.touches(_low, _high)
    is_match = condition.possible(_near, _near) & search_range.touches(_near, _near)

    def join_pairwise(keyed_probes: DataFrame, keyed_targets: DataFrame) -> DataFrame:
        pairs = keyed_probes.join(keyed_targets, "box").filter(is_match)
        return pairs.drop("box", "parent").withColumn(
            "near_count", lit(1).cast("bigint")
        )

    keyed_probes = _explode_probes_to_tiles(probes, search_range)
    keyed_targets = targets.toDF(
        *(f"near_{name}" for name in targets.columns)
    ).withColumn("box", search_range.tile(_near))
    dense_boxes = materialize(
        keyed_targets.groupBy("box").agg(*bbox_aggs).filter(is_dense)
    )
    # If no tile is far above the target threshold, comparing all pairs is faster than counting them first.
    if dense_boxes.filter(col("near_count") > 4 * crowding.targets).isEmpty():
        return join_pairwise(keyed_probes, keyed_targets)
    keyed_probes = (
        keyed_probes.join(dense_boxes, "box", "left")
        .filter(col("near_count").isNull() | may_match)
        .select(*keyed_probes.columns)
    )

    results = []
    for splits in crowding.divisions(search_range):
        if (
            skewed_boxes := _select_boxes_to_split(dense_boxes, keyed_probes, crowding)
        ) is None:
            break
        results.append(
            join_pairwise(
                *(
                    side.join(skewed_boxes, "box", "left_anti")
                    for side in (keyed_probes, keyed_targets)
                )
            )
        )
        cells = [
            search_range.cell(axis, _near(axis), splits[axis]) for axis in POINT_COLUMNS
        ]
        child_keys = {
            "parent": col("box"),
            "box": xxhash64("box", *cells, *condition.apart),
        }
        keyed_targets = materialize(
            keyed_targets.join(skewed_boxes, "box", "left_semi").withColumns(child_keys)
        )
        boxes = materialize(keyed_targets.groupBy("parent", "box").agg(*bbox_aggs))
        candidates = (
            keyed_probes.withColumnRenamed("box", "parent")
            .join(boxes, "parent")
            .filter(may_match)
        )
        if condition.certain is not None:
            all_match = condition.certain(_low, _high) & search_range.holds(_low, _high)
            max_cols = [_high(name).alias(f"near_{name}") for name in bounded_cols]
            results.append(
                candidates.filter(all_match).select(
                    *probes.columns, *max_cols, "near_count"
                )
            )
            candidates = candidates.filter(~all_match)
        keyed_probes, dense_boxes = materialize(
            candidates.select(*probes.columns, "box")
        ), boxes.filter(is_dense & is_splittable)
    results.append(join_pairwise(keyed_probes, keyed_targets))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
