"""Calendar dimensions. Their size depends on the years they span, not on the number of events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    dayofmonth,
    explode,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    trunc,
    year,
)

from tremorline.functions.instants import day_of

CALENDAR_SCHEMA = "Date date, Year bigint, MonthNo bigint, Month string, QuarterNo bigint, Quarter string, Day bigint"
DATE_HIERARCHY = ("Year", "Quarter", "Month", "Day")


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``day`` row per date from ``start`` to ``end`` inclusive; empty if the range is reversed."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("day"))


def calendar_attributes(date_col: Column) -> list[Column]:
    """Return year, month, quarter and day-of-month columns, plus English month and quarter labels."""
    return [
        year(date_col).cast("bigint").alias("Year"),
        month(date_col).cast("bigint").alias("MonthNo"),
        date_format(date_col, "MMMM").alias("Month"),
        quarter(date_col).cast("bigint").alias("QuarterNo"),
        concat(lit("Qtr "), quarter(date_col).cast("string")).alias("Quarter"),
        dayofmonth(date_col).cast("bigint").alias("Day"),
    ]


def expand_to_year_bounds(min_date: Column, max_date: Column) -> tuple[Column, Column]:
    """Return 1 January of the year of ``min_date`` and 31 December of the year of ``max_date``."""
    return trunc(min_date, "year"), make_date(year(max_date), lit(12), lit(31))


def build_calendar(df: DataFrame, time_col: str) -> DataFrame:
    """Build a daily calendar covering the full years spanned by ``time_col``; empty if the column is all null."""
    bounds = expand_to_year_bounds(
        F.min(time_col).cast("date"), F.max(time_col).cast("date")
    )
    days = df.agg(sequence(*bounds).alias("days")).select(explode("days").alias("Date"))
    return days.select("Date", *calendar_attributes(col("Date")))


def join_calendar(
    df: DataFrame, calendar: DataFrame, time_col: str, prefix: str
) -> DataFrame:
    """Left join the calendar on the date of ``time_col``, adding its hierarchy as ``<prefix>_year`` and so on."""
    levels = [col(level).alias(f"{prefix}_{level.lower()}") for level in DATE_HIERARCHY]
    date_dim = calendar.select(col("Date").alias("_date"), *levels)
    return df.join(date_dim, day_of(time_col) == col("_date"), "left").drop("_date")


def join_event_date(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar on the event date."""
    return join_calendar(df, calendar, "time", "event")


def join_updated_date(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar on the date the event was last updated."""
    return join_calendar(df, calendar, "updated", "update")


def order_calendar_labels(df: DataFrame) -> DataFrame:
    """Sort by quarter and month number so that the labels appear in calendar order."""
    return df.orderBy("QuarterNo", "MonthNo")
