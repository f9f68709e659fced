"""Running aggregates over ordered groups that may be too large for one task.

A window function sends each group to a single task. Here the rows are first range-partitioned into slices of
similar size, the window runs within each slice, and its result is combined with the totals of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tremorline.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that come strictly before (or after) the current row."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    looks_ahead: bool = False


def _null_safe_add(near: Column, far: Column) -> Column:
    return zeroifnull(near) + zeroifnull(far)


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, giving 0 for the first row."""
    return RunningAggregate(F.sum, _null_safe_add, value)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the preceding rows. Equivalent to ``lag`` when ``value`` is the leading sort key."""
    return RunningAggregate(F.max, greatest, value)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over the following rows. Equivalent to ``lead`` when ``value`` is the leading sort key."""
    return RunningAggregate(F.min, least, value, looks_ahead=True)


def _window_excluding_current_row(
    partition_by: Sequence[Column | str], order: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    direction = desc if looks_ahead else asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Ordering:
    """A grouping by ``keys`` (empty for one global group), sorted ascending by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the range partition ID as ``slice``. Boundaries are sampled, so materialize to keep them stable."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn("slice", spark_partition_id()))

    def with_running(
        self, sliced_df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add the named running aggregates to the output of ``sliced``, or to any subset of its rows."""
        partition_cols = ["slice", *self.keys]
        slice_totals = sliced_df.groupBy(*partition_cols).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carryover = slice_totals.select(
            struct(*partition_cols).alias("_part"),
            count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
            *(
                agg.aggregate(col(name))
                .over(
                    _window_excluding_current_row(self.keys, ["slice"], agg.looks_ahead)
                )
                .alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
        spanning = broadcast(carryover.filter(col("_slices") > 1))
        running_cols = {
            name: agg.combine(
                agg.aggregate(agg.value).over(
                    _window_excluding_current_row(
                        partition_cols, self.order, agg.looks_ahead
                    )
                ),
                col(f"_carried_{name}"),
            )
            for name, agg in aggregates.items()
        }
        # With about as many slices as tasks, hash partitioning would give some tasks several slices and others none.
        joined = sliced_df.repartitionByRange("slice").join(
            spanning, struct(*partition_cols) == col("_part"), "left"
        )
        return joined.withColumns(running_cols).drop(*carryover.columns)
