"""Dashboard aggregates: a summary card, and a map with one bubble per country and significance class."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnan,
    lit,
    row_number,
    when,
)

from tremorline import sql
from tremorline.functions.severity import rollup_event_metrics, event_metrics
from tremorline.operators.filters import cross_filter, filter_classes, filter_time_range
from tremorline.operators.refine import to_gold, to_silver
from tremorline.settings import REPORT_START
from tremorline.sources.dataset import read_gazetteer, read_gold, read_table

BUBBLE_KEYS = ("country_code", "sig_class")
# Gold columns that the semantic model sums by default.
SUMMED_COLUMNS = ("longitude", "latitude", "elevation", "sig", "mag")


def compute_headline_metrics(gold: DataFrame) -> DataFrame:
    """Compute the summary card metrics. Returns one row, even for empty input."""
    return gold.agg(*event_metrics())


def aggregate_map_bubbles(gold: DataFrame) -> DataFrame:
    """Aggregate event metrics for the map, with one row per country and significance class."""
    return gold.groupBy(*BUBBLE_KEYS).agg(*event_metrics())


def rank_by_count(bubbles: DataFrame) -> DataFrame:
    """Rank the map bubbles (at most three per country) by descending event count."""
    rank_window = Window.orderBy(
        desc("event_count"), asc_nulls_last("country_code"), "sig_class"
    )
    return bubbles.withColumn(
        "position", row_number().over(rank_window).cast("bigint")
    ).orderBy("position")


def build_dashboard(
    gold: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    classes: Sequence[str] | None = None,
    picks: DataFrame | None = None,
) -> DataFrame:
    """Build card and map rows, tagged by ``visual``, filtered by time range, classes and the ``picks`` cross-filter."""
    filtered = filter_classes(filter_time_range(gold, start, end), classes)
    bubbles = aggregate_map_bubbles(
        filtered if picks is None else cross_filter(filtered, picks)
    )
    card = bubbles.agg(*rollup_event_metrics()).withColumn("visual", lit("card"))
    return bubbles.select(lit("map").alias("visual"), "*").unionByName(
        card, allowMissingColumns=True
    )


def summarize(
    gold: DataFrame, by: Sequence[str], columns: Sequence[str] = SUMMED_COLUMNS
) -> DataFrame:
    """Compute ``sum_<column>`` per group, ignoring null and NaN values."""
    return gold.groupBy(*by).agg(
        *(F.sum(when(~isnan(name), col(name))).alias(f"sum_{name}") for name in columns)
    )


def country_severity_summary(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Aggregate raw features into event count and maximum magnitude per country and class, highest count first."""
    events = filter_time_range(
        to_silver(read_table(spark, data_dir, "feed_features")), since
    )
    return rank_by_count(
        aggregate_map_bubbles(to_gold(events, read_gazetteer(spark, data_dir)))
    )


def report_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = REPORT_START,
    end: datetime | None = None,
    classes: Sequence[str] | None = None,
) -> DataFrame:
    """Build the dashboard from stored events, defaulting to its saved filter state."""
    return build_dashboard(read_gold(spark, data_dir), start, end, classes)


def default_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the semantic model's default totals by country, significance class and magnitude type."""
    return summarize(read_gold(spark, data_dir), [*BUBBLE_KEYS, "magType"])


COUNTRY_SEVERITY_SUMMARY_SQL = f"""
WITH shown AS (SELECT * FROM {sql.latest(sql.DELIVERIES)} WHERE time >= '2023-01-01')
SELECT country_code, sig_class, {sql.EVENT_METRICS},
       row_number() OVER (ORDER BY count(id) DESC, country_code NULLS LAST, sig_class) AS position
FROM {sql.gold("shown")} GROUP BY country_code, sig_class"""

REPORT_DASHBOARD_SQL = f"""
WITH shown AS (SELECT * FROM {sql.STORED_GOLD} WHERE time >= '2023-01-01')
SELECT 'map' AS visual, country_code, sig_class, {sql.EVENT_METRICS} FROM shown GROUP BY country_code, sig_class
UNION ALL SELECT 'card', NULL, NULL, {sql.EVENT_METRICS} FROM shown"""

DEFAULT_SUMMARY_SQL = f"""
SELECT country_code, sig_class, magType,
       sum(longitude) FILTER (NOT isnan(longitude)) AS sum_longitude,
       sum(latitude) FILTER (NOT isnan(latitude)) AS sum_latitude,
       sum(elevation) AS sum_elevation, sum(sig)::BIGINT AS sum_sig, sum(mag) AS sum_mag
FROM {sql.STORED_GOLD} GROUP BY ALL"""
