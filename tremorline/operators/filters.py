"""Row filters for load jobs and report selectors."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tremorline.functions.instants import timestamp_literal, month_label
from tremorline.settings import LOOKBACK_DAYS


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return events from 00:00 on ``start`` (inclusive) to 00:00 on ``end`` (exclusive)."""
    return df.filter(
        (col("time") >= timestamp_literal(start))
        & (col("time") < timestamp_literal(end))
    )


def filter_previous_day(df: DataFrame, run_date: date) -> DataFrame:
    """Return events from the day before the run date."""
    return filter_date_range(df, run_date - timedelta(days=1), run_date)


def filter_recent_events(
    df: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return events strictly after 00:00 on the date ``lookback_days`` before the run date, with no upper bound.

    Also filters on ``event_month``, if present, to enable partition pruning.
    """
    cutoff = run_date - timedelta(days=lookback_days)
    if "event_month" in df.columns:
        df = df.filter(col("event_month") >= f"{cutoff:%Y-%m}")
    return df.filter(col("time") > timestamp_literal(cutoff))


def filter_time_range(
    df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return events from ``start`` to ``end`` inclusive. ``None`` leaves that side unbounded.

    Also filters on ``event_month``, if present, to enable partition pruning.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            df = df.filter(compare(col("time"), timestamp_literal(bound)))
            if "event_month" in df.columns:
                df = df.filter(
                    compare(col("event_month"), month_label(timestamp_literal(bound)))
                )
    return df


def in_months(months: DataFrame) -> Column:
    """Build an ``event_month IN (...)`` predicate. Months are collected as literals to enable partition pruning."""
    return col("event_month").isin([month for (month,) in months.distinct().collect()])


def filter_classes(df: DataFrame, classes: Sequence[str] | None = None) -> DataFrame:
    """Return events in the given significance classes, or all events if no classes are given."""
    return df.filter(col("sig_class").isin(*classes)) if classes else df


def cross_filter(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep rows that match ``selection`` on all of its columns, using a null-safe left semi join."""
    selected_keys = selection.select(
        struct(*selection.columns).alias("chosen")
    ).distinct()
    return df.join(
        selected_keys, struct(*selection.columns) == col("chosen"), "left_semi"
    )


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split rows into consecutive periods at the given cutoffs. Null timestamps go in the last period."""
    periods = []
    for cutoff in cutoffs:
        periods.append(df.filter(col(time_col) < timestamp_literal(cutoff)))
        df = df.filter(
            (col(time_col) >= timestamp_literal(cutoff)) | col(time_col).isNull()
        )
    return [*periods, df]
