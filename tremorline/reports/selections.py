"""Dashboard aggregates for many filter selections at once, and the values available in each selector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    grouping,
    least,
    lit,
    month,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
)

from tremorline import sql
from tremorline.functions.severity import rollup_event_metrics, event_metrics
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.ordering import Ordering, count_before
from tremorline.operators.refine import classify_significance, to_gold
from tremorline.operators.sizing import broadcast_if_small
from tremorline.reports.dashboard import BUBBLE_KEYS
from tremorline.scratch import materialize
from tremorline.sources.dataset import (
    read_gazetteer,
    read_gold,
    read_silver,
    read_table,
)

_NULL_MONTH_SENTINEL = -1


def _month_number(column: str) -> Column:
    return year(column) * 12 + month(column)


def _aggregate_by_time_span(gold: DataFrame, filters: DataFrame) -> DataFrame:
    """Pre-aggregate gold by map bubble and time span, where spans are months split at filter boundaries.

    No filter boundary falls inside a span, so any ``time`` in it determines whether the whole span matches a filter.
    """
    microsecond = expr("INTERVAL 1 MICROSECOND")
    bounds = filters.select(
        explode(array("time_from", col("time_to") + microsecond)).alias("cut")
    ).dropna()
    bounds = bounds.groupBy(_month_number("cut").alias("month")).agg(
        collect_set("cut").alias("cuts")
    )
    events = gold.withColumn(
        "month", coalesce(_month_number("time"), lit(_NULL_MONTH_SENTINEL))
    ).join(bounds, "month", "left")
    events = events.withColumn(
        "part", array_size(F.filter("cuts", lambda bound: bound <= col("time")))
    )
    return materialize(
        events.groupBy("month", "part", *BUBBLE_KEYS).agg(
            F.min("time").alias("time"), *event_metrics()
        )
    )


def _is_empty_selection(column: str) -> Column:
    return zeroifnull(array_size(column)) == 0


def aggregate_bubbles_per_filter(gold: DataFrame, filters: DataFrame) -> DataFrame:
    """Aggregate map bubbles for each filter's time range and classes.

    Gold is scanned once, and filters are joined to pre-aggregated spans rather than to individual events.
    """
    spans = _aggregate_by_time_span(gold, filters)
    min_month, max_month = (
        spans.filter(col("month") != _NULL_MONTH_SENTINEL)
        .agg(F.min("month"), F.max("month"))
        .first()
    )
    start_month = greatest(_month_number("time_from"), lit(min_month or 0))
    end_month = least(_month_number("time_to"), lit(max_month or 0))
    months = array_append(
        sequence(start_month, greatest(start_month, end_month)), _NULL_MONTH_SENTINEL
    )
    matched_spans = spans.join(
        filters.withColumn("month", explode(months)), "month"
    ).filter(
        (col("time_from").isNull() | (col("time") >= col("time_from")))
        & (col("time_to").isNull() | (col("time") <= col("time_to")))
        & (_is_empty_selection("classes") | array_contains("classes", col("sig_class")))
    )
    return matched_spans.groupBy("filter_id", *BUBBLE_KEYS).agg(*rollup_event_metrics())


def aggregate_card_per_filter(gold: DataFrame, filters: DataFrame) -> DataFrame:
    """Aggregate card metrics for each filter, cross-filtered by the bubbles in its ``picks``, if any."""
    selections = filters.select("filter_id", "picks")
    bubbles = aggregate_bubbles_per_filter(gold, filters).withColumnRenamed(
        "filter_id", "shown_by"
    )
    is_selected = _is_empty_selection("picks") | array_contains(
        "picks", struct(*BUBBLE_KEYS)
    )
    selected_bubbles = selections.join(
        bubbles, (col("filter_id") == col("shown_by")) & is_selected, "left"
    )
    return selected_bubbles.groupBy("filter_id").agg(*rollup_event_metrics())


def build_drill_through_pages(
    silver: DataFrame, gazetteer: Gazetteer, requests: DataFrame
) -> DataFrame:
    """Build card and map rows for the events matching each request's ``times``. Only those events are geocoded."""
    request_times = requests.select(
        "request_id", explode_outer(array_distinct("times")).alias("time")
    )
    matched_events = silver.join(
        broadcast_if_small(request_times.select("time").distinct()), "time", "left_semi"
    )
    metrics_by_time = (
        to_gold(matched_events, gazetteer)
        .groupBy("time", *BUBBLE_KEYS)
        .agg(*event_metrics())
    )
    visual = when(grouping("sig_class") == 1, "card").otherwise("map").alias("visual")
    pages = (
        request_times.join(materialize(metrics_by_time), "time", "left")
        .groupingSets(
            [["request_id"], ["request_id", *BUBBLE_KEYS]], "request_id", *BUBBLE_KEYS
        )
        .agg(visual, *rollup_event_metrics())
    )
    filtered = pages.filter((col("visual") == "card") | col("sig_class").isNotNull())
    return filtered.select(
        "request_id", "visual", *BUBBLE_KEYS, "event_count", "max_mag"
    )


def get_distinct_classes(gold: DataFrame) -> DataFrame:
    """Return the distinct significance classes."""
    return gold.select("sig_class").distinct()


def get_time_bounds(gold: DataFrame, *by: str) -> DataFrame:
    """Return the earliest and latest ``time`` and ``updated``, overall or per group."""
    return gold.groupBy(*by).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"),
    )


def rank_distinct_times(events: DataFrame) -> DataFrame:
    """Return each distinct ``time`` with its ``position`` in ascending order."""
    ordering = Ordering(keys=[], order=["time"])
    times = ordering.sliced(events.select("time").dropna().distinct())
    ranked = ordering.with_running(times, earlier=count_before()).orderBy(
        "slice", "time"
    )
    return ranked.select("time", (col("earlier") + 1).alias("position"))


def filtered_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map bubbles for every saved time range and class selection."""
    return aggregate_bubbles_per_filter(
        read_gold(spark, data_dir), read_table(spark, data_dir, "report_filters")
    )


def cross_filtered_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card metrics for every saved filter, cross-filtered by its selected map bubbles."""
    return aggregate_card_per_filter(
        read_gold(spark, data_dir), read_table(spark, data_dir, "report_filters")
    )


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card and map rows for every drill-through request."""
    requests = read_table(spark, data_dir, "drill_requests")
    return build_drill_through_pages(
        read_silver(spark, data_dir), read_gazetteer(spark, data_dir), requests
    )


def selector_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp bounds of each selectable class, plus an overall ``All`` row."""
    per_class = get_time_bounds(
        classify_significance(read_silver(spark, data_dir)), "sig_class"
    )
    overall = per_class.agg(
        F.min("first_time"),
        F.max("last_time"),
        F.min("first_updated"),
        F.max("last_updated"),
    )
    return per_class.union(overall.select(lit("All"), "*"))


def time_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored event times, ordered for the range selector."""
    return rank_distinct_times(read_silver(spark, data_dir))


_PASSES_SQL = """
    (time_from IS NULL OR time >= time_from) AND (time_to IS NULL OR time <= time_to)
    AND (coalesce(len(classes), 0) = 0 OR list_contains(classes, sig_class))"""

FILTERED_MAPS_SQL = f"""
SELECT filter_id, country_code, sig_class, {sql.EVENT_METRICS}
FROM report_filters JOIN {sql.STORED_GOLD} ON {_PASSES_SQL} GROUP BY ALL"""

CROSS_FILTERED_CARDS_SQL = f"""
WITH chosen AS (SELECT filter_id, unnest(picks) AS pick FROM report_filters),
passed AS (
    SELECT filter_id, id, mag FROM report_filters f JOIN {sql.STORED_GOLD} g ON {_PASSES_SQL}
    WHERE coalesce(len(picks), 0) = 0 OR EXISTS (
        SELECT 1 FROM chosen c WHERE c.filter_id = f.filter_id AND pick.sig_class = g.sig_class
        AND pick.country_code IS NOT DISTINCT FROM g.country_code))
SELECT filter_id, {sql.EVENT_METRICS} FROM report_filters LEFT JOIN passed USING (filter_id) GROUP BY ALL"""

DRILL_THROUGH_SQL = f"""
WITH shown AS (SELECT * FROM drill_requests JOIN {sql.STORED_GOLD} ON list_contains(times, time))
SELECT request_id, 'map' AS visual, country_code, sig_class, {sql.EVENT_METRICS} FROM shown GROUP BY ALL
UNION ALL
SELECT request_id, 'card', NULL, NULL, {sql.EVENT_METRICS}
FROM drill_requests LEFT JOIN shown USING (request_id) GROUP BY request_id"""

SELECTOR_DOMAINS_SQL = f"""
SELECT coalesce(class, 'All') AS sig_class, min(time) AS first_time, max(time) AS last_time,
       min(updated) AS first_updated, max(updated) AS last_updated
FROM (SELECT *, {sql.sig_class()} AS class FROM stored_events) GROUP BY ROLLUP (class)"""

TIME_DOMAIN_SQL = """
SELECT time, row_number() OVER (ORDER BY time) AS position FROM stored_events WHERE time IS NOT NULL GROUP BY time"""
