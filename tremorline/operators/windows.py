"""Date windows for feed requests. The start is inclusive and the end is exclusive.

Events are counted per day in a distributed aggregation. All later steps operate on one row per day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tremorline.functions.instants import day_of
from tremorline.operators.calendars import date_spine
from tremorline.settings import REQUEST_LIMIT

WINDOW = ("window_start", "window_end")


def days_to_windows(days: DataFrame) -> DataFrame:
    """Convert each ``day`` to a single-day window."""
    return days.select(
        col("day").alias("window_start"), date_add("day", 1).alias("window_end")
    )


def explode_window_days(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per ``day``."""
    days = sequence("window_start", date_sub("window_end", 1))
    return windows.filter(col("window_start") < col("window_end")).withColumn(
        "day", explode(days)
    )


def single_day_windows(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one window for each day in the range."""
    return days_to_windows(date_spine(spark, start, end - timedelta(days=1)))


def extent(windows: DataFrame) -> tuple[date, date] | None:
    """Collect the earliest start and latest end for use in scan filters, or return None if there are no windows."""
    start, end = windows.agg(F.min("window_start"), F.max("window_end")).first()
    return None if start is None else (start, end)


def count_by_day(events: DataFrame) -> DataFrame:
    """Count events per ``day`` as ``feature_count``, ignoring rows with a null time."""
    timestamped = events.filter(col("time").isNotNull())
    return timestamped.groupBy(day_of("time").alias("day")).agg(
        count("*").alias("feature_count")
    )


def _fill_missing_days(daily_counts: DataFrame, start: date, end: date) -> DataFrame:
    days = date_spine(daily_counts.sparkSession, start, end - timedelta(days=1))
    return days.join(daily_counts, "day", "left").fillna({"feature_count": 0})


def running_counts(daily_counts: DataFrame, start: date, end: date) -> DataFrame:
    """Return every day in the range with its count and ``running_count``, the cumulative total through that day."""
    running_total = F.sum("feature_count").over(Window.orderBy("day"))
    return _fill_missing_days(daily_counts, start, end).withColumn(
        "running_count", running_total
    )


def count_by_window(daily_counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``feature_count`` to each window, as the difference between the running totals at its boundaries."""
    boundaries = windows.select(explode(array(*WINDOW)).alias("day")).distinct()
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = daily_counts.join(boundaries, "day", "full").select(
        "day", zeroifnull(F.sum("feature_count").over(preceding_days))
    )
    joined = windows.join(
        prefix_sums.toDF("window_start", "before_start"), "window_start"
    )
    joined = joined.join(prefix_sums.toDF("window_end", "before_end"), "window_end")
    difference = greatest(col("before_end") - col("before_start"), lit(0))
    return joined.select(*windows.columns, difference.alias("feature_count"))


def split_range_into_windows(
    daily_counts: DataFrame,
    start: date,
    end: date,
    caps: Sequence[int] = (REQUEST_LIMIT,),
) -> DataFrame:
    """Apply ``split_days_into_windows`` to the whole date range for each cap."""
    return split_days_into_windows(_fill_missing_days(daily_counts, start, end), caps)


def split_days_into_windows(
    daily_counts: DataFrame, caps: Sequence[int] = (REQUEST_LIMIT,)
) -> DataFrame:
    """For each cap, greedily group consecutive days into the longest windows whose counts stay below it.

    A day whose count alone reaches the cap gets its own window, flagged ``over_cap``.
    """

    def merge_day(windows: Column, day: Column) -> Column:
        current = get(windows, 0)
        total = current["feature_count"] + day["feature_count"]
        extended = current.withField("window_end", day["window_end"]).withField(
            "feature_count", total
        )
        closed = F.slice(windows, 2, size(windows))
        can_extend = (total < col("cap")) & (
            current["window_end"] == day["window_start"]
        )
        return when(can_extend, concat(array(extended), closed)).otherwise(
            concat(array(day), windows)
        )

    day_window = struct(
        col("day").alias("window_start"),
        date_add("day", 1).alias("window_end"),
        "feature_count",
    )
    days = daily_counts.agg(sort_array(collect_list(day_window)).alias("days"))
    days_by_cap = days.withColumn("cap", explode(lit(list(caps)).cast("array<bigint>")))
    empty_windows = array().cast(
        "array<struct<window_start: date, window_end: date, feature_count: bigint>>"
    )
    windows = days_by_cap.select(
        "cap", inline(aggregate("days", empty_windows, merge_day))
    )
    return windows.withColumn("over_cap", col("feature_count") >= col("cap"))
