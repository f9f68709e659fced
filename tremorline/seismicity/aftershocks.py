"""Foreshock and aftershock counts and aftershock decay rates for strong events."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expm1,
    lit,
    log,
    rint,
    sequence,
    when,
)

from tremorline import sql
from tremorline.functions.instants import duration_micros
from tremorline.operators.proximity import (
    POINT_COLUMNS,
    REBALANCE_ONLY,
    JoinCondition,
    SkewConfig,
    SearchRange,
    near_pairs,
)
from tremorline.scratch import materialize
from tremorline.seismicity.catalogue import build_catalogue, located_events_sql
from tremorline.sources.dataset import read_silver

STRONG_MAG = 6
RADIUS_KM = 100
AFTERSHOCK_WINDOW = timedelta(days=30)
# Omori-Utsu law: the aftershock rate after t days is modelled as (t + ONSET_DAYS)^-p, with p in DECAY_RANGE.
ONSET_DAYS = 0.05
DECAY_RANGE = (0.2, 3.0)
_DAY_MICROS = duration_micros(timedelta(days=1))


def _filter_strong_events(events: DataFrame) -> DataFrame:
    return materialize(events.filter(col("mag") >= STRONG_MAG))


def _clamped_strength() -> Column:
    """Bucket strong neighbours by magnitude and map the rest to null, so the two never share a bounding box."""
    return when(col("near_mag") >= STRONG_MAG, rint(10 * col("near_mag")))


def count_neighbours(
    events: DataFrame, crowding: SkewConfig = SkewConfig()
) -> DataFrame:
    """Return each strong event with its foreshock count, aftershock count and maximum aftershock magnitude."""
    strong_events = _filter_strong_events(events)
    mag = col("mag")
    event_time = col("t")
    weaker_condition = JoinCondition(
        ranged=["mag"],
        possible=lambda low, high: (low("mag") < mag)
        & ((low("t") != event_time) | (high("t") != event_time)),
        certain=lambda low, high: (high("mag") < mag)
        & ((low("t") > event_time) | (high("t") < event_time)),
        apart=[_clamped_strength()],
    )
    search_range = SearchRange(
        RADIUS_KM, before=AFTERSHOCK_WINDOW, after=AFTERSHOCK_WINDOW
    )
    neighbours = near_pairs(
        strong_events.drop("time"),
        events.select("mag", *POINT_COLUMNS),
        search_range,
        weaker_condition,
        crowding,
    )
    is_aftershock = col("near_t") > event_time
    counts = neighbours.groupBy("id").agg(
        F.sum(when(is_aftershock, col("near_count"))).alias("aftershocks"),
        F.sum(when(~is_aftershock, col("near_count"))).alias("foreshocks"),
        F.max(when(is_aftershock, col("near_mag"))).alias("max_aftershock_mag"),
    )
    return (
        strong_events.select("id", "time", "mag")
        .join(counts, "id", "left")
        .fillna(0, ["aftershocks", "foreshocks"])
    )


def _estimate_decay_exponent(mean_log_delay: Column) -> Column:
    """Find the maximum likelihood estimate of the decay exponent p by bisection.

    The likelihood peaks where the expected ln(t + ONSET_DAYS), which decreases with p, equals the observed mean.
    """
    log_start = math.log(ONSET_DAYS)
    log_span = math.log(1 + AFTERSHOCK_WINDOW.days / ONSET_DAYS)

    def expected_log_delay(decay_p: Column) -> Column:
        scaled_exponent = (1 - decay_p) * log_span
        fraction = when(
            F.abs(scaled_exponent) < 1e-4, 0.5 + scaled_exponent / 12
        ).otherwise(-1 / expm1(-scaled_exponent) - 1 / scaled_exponent)
        return log_start + log_span * fraction

    def refine_lower_bound(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + (DECAY_RANGE[1] - DECAY_RANGE[0]) / F.pow(
            2.0, iteration
        )
        return when(expected_log_delay(midpoint) >= mean_log_delay, midpoint).otherwise(
            lower_bound
        )

    estimate = aggregate(
        sequence(lit(1), lit(52)), lit(DECAY_RANGE[0]), refine_lower_bound
    )
    return when(
        expected_log_delay(lit(DECAY_RANGE[1])) >= mean_log_delay, DECAY_RANGE[1]
    ).otherwise(estimate)


def fit_decay(
    events: DataFrame, min_aftershocks: int = 10, crowding: SkewConfig = REBALANCE_ONLY
) -> DataFrame:
    """Fit ``decay_p`` for each strong event with enough aftershocks. The fit needs only their mean log delay."""
    aftershock_condition = JoinCondition(
        ["mag"], lambda low, high: (low("mag") < col("mag")) & (high("t") > col("t"))
    )
    strong_events = _filter_strong_events(events).drop("time")
    search_range = SearchRange(RADIUS_KM, after=AFTERSHOCK_WINDOW)
    aftershocks = near_pairs(
        strong_events,
        events.select("mag", *POINT_COLUMNS),
        search_range,
        aftershock_condition,
        crowding,
    )
    log_delay = log((col("near_t") - col("t")) / _DAY_MICROS + ONSET_DAYS)
    delay_stats = aftershocks.groupBy("id").agg(
        count("*").alias("aftershocks"), avg(log_delay).alias("mean_log_delay")
    )
    eligible_events = delay_stats.filter(col("aftershocks") >= min_aftershocks)
    return eligible_events.select(
        "id",
        "aftershocks",
        _estimate_decay_exponent(col("mean_log_delay")).alias("decay_p"),
    )


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the smaller events within 100 km and 30 days of each stored event of magnitude 6 or more."""
    return count_neighbours(build_catalogue(read_silver(spark, data_dir)))


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the aftershock decay exponent of each strong stored event by maximum likelihood."""
    return fit_decay(build_catalogue(read_silver(spark, data_dir)))


AFTERSHOCK_COUNTS_SQL = f"""
WITH located AS {located_events_sql()}
SELECT a.id, a.time, a.mag, count(*) FILTER (b.time > a.time) AS aftershocks,
       count(*) FILTER (b.time < a.time) AS foreshocks, max(b.mag) FILTER (b.time > a.time) AS max_aftershock_mag
FROM (SELECT * FROM located WHERE mag >= 6) a LEFT JOIN located b
    ON b.mag < a.mag AND b.time BETWEEN a.time - INTERVAL 30 DAY AND a.time + INTERVAL 30 DAY
    AND {sql.km("a", "b")} <= 100
GROUP BY a.id, a.time, a.mag"""
