"""Audit request outcomes and date coverage gaps for each collector."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tremorline import sql
from tremorline.operators.flatten import flatten_raw_features
from tremorline.settings import RUN_DATE, SEED_DATE
from tremorline.sources.dataset import read_table
from tremorline.sources.responses import explode_features, build_fetch_report


def find_coverage_gaps(report: DataFrame, start: date, end: date) -> DataFrame:
    """Return each collector's maximal date ranges within ``[start, end)`` that no successful response covers."""
    clipped_start = greatest("window_start", lit(start))
    clipped_end = least("window_end", lit(end))
    has_coverage = (col("outcome") == "ok") & (clipped_start < clipped_end)
    # Add an empty sentinel interval at the end of the range to close each collector's trailing gap.
    sentinel = struct(lit(end).alias("since"), lit(end).alias("until"))
    interval = when(
        has_coverage, struct(clipped_start.alias("since"), clipped_end.alias("until"))
    ).otherwise(sentinel)
    intervals = report.select("collector_id", inline(array(interval, sentinel)))
    longest_intervals = intervals.groupBy("collector_id", "since").agg(
        F.max("until").alias("until")
    )

    preceding_rows = (
        Window.partitionBy("collector_id")
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = longest_intervals.select(
        "collector_id",
        coalesce(F.max("until").over(preceding_rows), lit(start)).alias("gap_start"),
        col("since").alias("gap_end"),
    )
    return gaps.withColumn("gap_days", datediff("gap_end", "gap_start")).filter(
        col("gap_days") > 0
    )


def fetch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status, outcome and feature count of each request."""
    return build_fetch_report(read_table(spark, data_dir, "feed_responses")).drop(
        "fetched_at"
    )


def response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses to one row per feature, keeping its response ID and position."""
    raw_features = explode_features(read_table(spark, data_dir, "feed_responses"))
    return flatten_raw_features(raw_features, "response_id", "position")


def fetch_coverage_gaps(
    spark: SparkSession, data_dir: str, start: date = SEED_DATE, end: date = RUN_DATE
) -> DataFrame:
    """Return the gaps in each collector's history, which a backfill that stops at the earliest day would miss."""
    return find_coverage_gaps(fetch_status_report(spark, data_dir), start, end)


FETCH_STATUS_REPORT_SQL = f"""
SELECT response_id, collector_id, window_start, window_end, status,
       CASE WHEN features IS NOT NULL THEN 'ok' WHEN status = 200 THEN 'unreadable'
            WHEN status IS NULL THEN 'no_answer' ELSE 'failed' END AS outcome,
       len(features) AS feature_count
FROM {sql.RESPONSES}"""

RESPONSE_FEATURES_SQL = f"SELECT response_id, position, {sql.SILVER} FROM {sql.flat_features(sql.RESPONSES)}"

FETCH_COVERAGE_GAPS_SQL = f"""
WITH good AS MATERIALIZED {sql.VALID_RESPONSES},
missed AS (
    SELECT collector_id, day, day - (row_number() OVER (PARTITION BY collector_id ORDER BY day))::INT AS run
    FROM (SELECT DISTINCT collector_id FROM feed_responses) c, {sql.days("DATE '2020-01-01'", "DATE '2024-06-30'")}
    WHERE NOT EXISTS (
        SELECT 1 FROM good g WHERE g.collector_id = c.collector_id AND day >= window_start AND day < window_end))
SELECT collector_id, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*)::INT AS gap_days
FROM missed GROUP BY collector_id, run"""
