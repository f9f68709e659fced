"""Reconcile events across layers and measure delivery latency."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tremorline import sql
from tremorline.functions.instants import (
    day_of,
    epoch_micros,
    floor_div,
    from_epoch_millis,
    month_label,
)
from tremorline.operators.dedupe import keep_first
from tremorline.operators.flatten import flatten_raw_features
from tremorline.scratch import materialize
from tremorline.settings import LOOKBACK_DAYS
from tremorline.sources.dataset import read_deliveries, read_silver, read_table
from tremorline.sources.landing import explode_file_features

_MINUTE_MS = 60_000
_HOUR_MS = 60 * _MINUTE_MS


def reconcile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count IDs by their earliest event month and their presence in each layer, flagged as ``in_<layer>``."""
    tagged_layers = (
        df.select("id", "time", lit(name).alias("layer")) for name, df in layers.items()
    )
    flags = [bool_or(col("layer") == name).alias(f"in_{name}") for name in layers]
    combined = reduce(DataFrame.unionByName, tagged_layers).dropna(subset="id")
    per_id = combined.groupBy("id").agg(
        month_label(F.min("time")).alias("event_month"), *flags
    )
    return per_id.groupBy(*per_id.columns[1:]).agg(count("*").alias("id_count"))


def _compute_required_lookback(deliveries: DataFrame) -> DataFrame:
    """Return the gold run date after each event's first delivery and the lookback needed to include the event."""
    with_id = deliveries.dropna(subset="id").select("id", "delivered_at", "time")
    first_deliveries = keep_first(
        with_id, ["id"], ["delivered_at", asc_nulls_last("time")]
    )
    run_date = date_add(day_of("delivered_at"), 1)
    # The lookback's lower bound is exclusive, so an event at exactly midnight needs one extra day.
    days_needed = datediff(
        run_date, (col("time") - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    )
    return first_deliveries.select(
        "id", "time", run_date.alias("run_date"), days_needed.alias("days_needed")
    )


def find_lookback_misses(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return late or null-time events missed by the gold run after their first delivery, with the lookback needed."""
    return _compute_required_lookback(deliveries).filter(
        col("time").isNull() | (col("days_needed") > lookback_days)
    )


def compute_lookback_coverage(deliveries: DataFrame) -> DataFrame:
    """Return the cumulative count and share of all events for each lookback that increases coverage."""
    lookback_days = (
        when(col("days_needed") < 0, 0)
        .otherwise(col("days_needed"))
        .alias("lookback_days")
    )
    counts = _compute_required_lookback(deliveries).groupBy(lookback_days).count()
    # The unpartitioned window only sees one row per lookback value.
    lookback_window = Window.orderBy(asc_nulls_last("lookback_days"))
    running_count = F.sum("count").over(lookback_window)
    total = F.sum("count").over(
        lookback_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    coverage = counts.select(
        "lookback_days",
        running_count.alias("event_count"),
        (running_count / total).alias("share"),
    )
    return coverage.dropna(subset="lookback_days")


def find_delivery_gaps(
    features: DataFrame, min_hours: int = 24, factor: int = 10
) -> DataFrame:
    """Find delivery gaps, in whole hours, of at least ``min_hours`` and ``factor`` times the network's mean gap.

    A gap that extends through the latest delivery hour of any network is ``open`` and is excluded from the mean.
    """
    hour = floor_div(epoch_micros(col("delivered_at")), 1000 * _HOUR_MS).alias("hour")
    # Deduplicate to one row per network and hour before the window shuffles each network into a single task.
    active_hours = materialize(features.select("net", hour).distinct())
    latest_hour = active_hours.agg(zeroifnull(F.max("hour"))).first()[0]
    network_window = Window.partitionBy("net")
    gaps = active_hours.withColumn(
        "ended", lead("hour").over(network_window.orderBy("hour")) - col("hour") - 1
    ).select(
        "net",
        from_epoch_millis((col("hour") + 1) * _HOUR_MS).alias("silent_from"),
        coalesce("ended", latest_hour - col("hour")).alias("hours"),
        col("ended").isNull().alias("open"),
        avg("ended").over(network_window).alias("usual_hours"),
    )
    return gaps.filter(
        col("hours") >= greatest(lit(min_hours), factor * col("usual_hours"))
    )


def _find_percentile_buckets(lags: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Find the ``minute`` bucket containing each lag percentile per network, and its rank (``place``) in the bucket."""
    histogram = lags.groupBy("network", "minute").agg(
        count("*").alias("size"), F.max("lag").alias("longest")
    )
    network_window = Window.partitionBy("network")
    bucket_stats = histogram.select(
        "network",
        "minute",
        "size",
        (F.sum("size").over(network_window.orderBy("minute")) - col("size")).alias(
            "shorter"
        ),
        F.sum("size").over(network_window).alias("event_count"),
        F.max("longest").over(network_window).alias("max_ms"),
    )
    rank_in_bucket = floor_div(col("percent") * col("event_count") + 99, 100) - col(
        "shorter"
    )
    candidates = bucket_stats.withColumn(
        "percent", explode(lit(list(percentiles)))
    ).withColumn("place", rank_in_bucket)
    return candidates.filter(col("place").between(1, col("size"))).drop(
        "size", "shorter"
    )


def compute_lag_percentiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the lag from event time to first delivery per network, in milliseconds.

    To avoid sorting a network's events, a per-minute histogram finds the bucket and counts within it find the value.
    """
    valid_deliveries = deliveries.dropna(subset=["id", "time"]).select(
        "id", "delivered_at", "time", "net"
    )
    first_deliveries = keep_first(
        valid_deliveries, ["id"], ["delivered_at", "time", asc_nulls_last("net")]
    )
    lag_ms = floor_div(
        epoch_micros(col("delivered_at")) - epoch_micros(col("time")), 1000
    )
    # Wrap the network in a struct to make the join null-safe.
    join_keys = {"network": struct("net"), "minute": floor_div(col("lag"), _MINUTE_MS)}
    lags = materialize(first_deliveries.select("net", lag_ms.alias("lag"))).withColumns(
        join_keys
    )

    buckets = materialize(_find_percentile_buckets(lags, percentiles))
    counts = (
        lags.join(buckets, list(join_keys)).groupBy(*buckets.columns, "lag").count()
    )
    rank_reached = F.sum("count").over(
        Window.partitionBy("network", "percent").orderBy("lag")
    ) >= col("place")
    percentile_exprs = {
        f"p{percent}_ms": F.min(when(col("percent") == percent, col("lag")))
        for percent in percentiles
    }
    by_network = (
        counts.withColumn("reached", rank_reached)
        .filter("reached")
        .groupBy("network", "event_count", "max_ms")
    )
    lag_stats = by_network.agg(
        *(expr.alias(name) for name, expr in percentile_exprs.items())
    )
    return lag_stats.select("network.net", "event_count", *percentile_exprs, "max_ms")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly event counts across the feed, the landed files and silver."""
    bronze = flatten_raw_features(
        explode_file_features(read_table(spark, data_dir, "landed_files"))
    )
    feed = read_deliveries(spark, data_dir)
    silver = read_silver(spark, data_dir)
    return reconcile_layers({"feed": feed, "bronze": bronze, "silver": silver})


def lookback_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered events that reach gold only in a full refresh."""
    return find_lookback_misses(read_deliveries(spark, data_dir, "delivered_at"))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of delivered events that daily runs would load at each lookback length."""
    return compute_lookback_coverage(read_deliveries(spark, data_dir, "delivered_at"))


def network_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusually long delivery gaps per network, where low activity on the map may indicate an outage."""
    return find_delivery_gaps(read_table(spark, data_dir, "feed_features"))


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery lag percentiles per network, for tuning the lookback."""
    return compute_lag_percentiles(
        read_deliveries(spark, data_dir, "delivered_at", "net")
    )


LAYER_RECONCILIATION_SQL = f"""
SELECT event_month, in_feed, in_bronze, in_silver, count(*) AS id_count
FROM (SELECT {sql.month_label("min(time)")} AS event_month, bool_or(layer = 'feed') AS in_feed,
             bool_or(layer = 'bronze') AS in_bronze, bool_or(layer = 'silver') AS in_silver
      FROM (SELECT id, time, 'feed' AS layer FROM {sql.DELIVERIES}
            UNION ALL SELECT id, time, 'bronze' FROM {sql.flat_features(sql.DATA_FILES)}
            UNION ALL SELECT id, time, 'silver' FROM stored_events)
      WHERE id IS NOT NULL GROUP BY id)
GROUP BY ALL"""

_LOOKBACK_NEEDED_SQL = f"""
SELECT id, time, run_date, (run_date - time::DATE + (time = time::DATE)::INT)::INT AS days_needed
FROM (SELECT id, time, delivered_at::DATE + 1 AS run_date FROM {sql.DELIVERIES} WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at, time NULLS LAST) = 1)"""

LOOKBACK_MISSES_SQL = (
    f"{_LOOKBACK_NEEDED_SQL} WHERE time IS NULL OR time <= run_date - 7"
)

LOOKBACK_COVERAGE_SQL = f"""
WITH arrivals AS ({_LOOKBACK_NEEDED_SQL})
SELECT lookback_days, count(*) FILTER (time > run_date - lookback_days) AS event_count, event_count / count(*) AS share
FROM (SELECT DISTINCT greatest(days_needed, 0) AS lookback_days FROM arrivals WHERE time IS NOT NULL), arrivals
GROUP BY lookback_days"""

NETWORK_SILENCES_SQL = """
SELECT net, active + INTERVAL 1 HOUR AS silent_from, coalesce(ended, date_diff('hour', active, latest)) AS hours,
       ended IS NULL AS open, avg(ended) OVER (PARTITION BY net) AS usual_hours
FROM (SELECT *, max(active) OVER () AS latest,
             date_diff('hour', active, lead(active) OVER (PARTITION BY net ORDER BY active)) - 1 AS ended
      FROM (SELECT DISTINCT net, date_trunc('hour', delivered_at) AS active FROM feed_features))
QUALIFY hours >= greatest(24, 10 * usual_hours)"""

DELIVERY_LAG_PERCENTILES_SQL = f"""
SELECT net, len(lags) AS event_count, lags[(50 * len(lags) + 99) // 100] AS p50_ms,
       lags[(90 * len(lags) + 99) // 100] AS p90_ms, lags[(99 * len(lags) + 99) // 100] AS p99_ms, lags[-1] AS max_ms
FROM (SELECT net, list_sort(list(floor((epoch_us(delivered_at) - epoch_us(time)) / 1000)::BIGINT)) AS lags
      FROM (SELECT * FROM {sql.DELIVERIES} WHERE id IS NOT NULL AND time IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at, time, net NULLS LAST) = 1)
      GROUP BY net)"""
