"""Historical backfill from a seed date up to the earliest day already in silver."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tremorline import sql
from tremorline.operators.calendars import date_spine
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.windows import (
    WINDOW,
    split_days_into_windows,
    explode_window_days,
)
from tremorline.plans.gold import load_all_gold
from tremorline.plans.lake import Lake, lake_over
from tremorline.plans.request_windows import capped_windows_sql
from tremorline.plans.silver import load_bronze_history
from tremorline.schemas import FEATURE_SCHEMA, GOLD_COLUMNS
from tremorline.scratch import materialize
from tremorline.settings import REQUEST_LIMIT, RUN_DATE, SEED_DATE
from tremorline.sources.dataset import read_gazetteer, read_table
from tremorline.sources.feeds import ArchivedFeed, CountingFeed


def get_backfill_end_date(silver: DataFrame, run_date: date) -> date:
    """Return the date of the earliest stored event, or the run date if there is none."""
    return silver.agg(F.min("time").cast("date")).first()[0] or run_date


def _get_backfill_days(lake: Lake, seed_date: date, run_date: date) -> DataFrame:
    return date_spine(
        lake.spark,
        seed_date,
        get_backfill_end_date(lake.silver.read(), run_date) - timedelta(days=1),
    )


def backfill_bronze(
    lake: Lake,
    feed: CountingFeed,
    run_date: date,
    seed_date: date = SEED_DATE,
    limit: int = REQUEST_LIMIT,
) -> DataFrame:
    """Backfill bronze only, overwriting previously landed windows, and return the request windows."""
    windows = materialize(
        split_days_into_windows(
            feed.daily_counts(_get_backfill_days(lake, seed_date, run_date)), [limit]
        )
    )
    feed.land(windows, lake.bronze)
    return windows


def run_backfill(
    lake: Lake,
    feed: CountingFeed,
    gazetteer: Gazetteer,
    run_date: date,
    seed_date: date = SEED_DATE,
    limit: int = REQUEST_LIMIT,
) -> None:
    """Land the missing history, load all of bronze into silver and all of silver into gold, then publish gold.

    The planned windows are persisted so the next run can retry days that failed to land, even if silver by then
    contains earlier events. That run recounts those days and splits them into windows using its own limit.
    """
    required_days = _get_backfill_days(lake, seed_date, run_date).union(
        explode_window_days(lake.planned_windows.read()).select("day")
    )
    missing_days = required_days.subtract(
        explode_window_days(lake.bronze.whole_windows()).select("day")
    )
    lake.planned_windows.replace(
        split_days_into_windows(feed.daily_counts(missing_days), [limit]).select(
            *WINDOW
        )
    )
    feed.land(lake.planned_windows.read(), lake.bronze)
    load_bronze_history(lake)
    load_all_gold(lake, gazetteer, run_date)
    lake.publish()


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    seed_date: date = SEED_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run a backfill from the feed archive and return the gold table."""
    lake = lake_over(spark, data_dir)
    feed = ArchivedFeed(read_table(spark, data_dir, "feed_features"))
    run_backfill(lake, feed, read_gazetteer(spark, data_dir), run_date, seed_date)
    return lake.gold.read().select(*GOLD_COLUMNS)


def bronze_backfill_landing(
    spark: SparkSession,
    data_dir: str,
    seed_date: date = SEED_DATE,
    limit: int = REQUEST_LIMIT,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill bronze and read back every landed feature with its request window."""
    lake = lake_over(spark, data_dir)
    feed = ArchivedFeed(read_table(spark, data_dir, "feed_features"))
    windows = backfill_bronze(lake, feed, run_date, seed_date, limit)
    # Safe to broadcast: there is at most one window per day.
    landed = lake.bronze.read(feature_type=FEATURE_SCHEMA).join(
        broadcast(windows), list(WINDOW)
    )
    time_cols = [
        col(f"feature.properties.{name}").alias(f"{name}_ms")
        for name in ("time", "updated")
    ]
    return landed.select(*WINDOW, "over_cap", "feature.id", *time_cols)


_BOUND_SQL = "(SELECT coalesce(min(time)::DATE, DATE '2024-07-01') FROM stored_events)"

HISTORICAL_BACKFILL_SQL = f"""
WITH past AS (SELECT * FROM {sql.DELIVERIES} WHERE time >= '2020-01-01' AND time < {_BOUND_SQL}),
silver AS (SELECT * FROM stored_events UNION ALL {sql.unseen("past", "stored_events")})
SELECT * FROM {sql.gold(sql.latest("silver"))}"""

BRONZE_BACKFILL_LANDING_SQL = f"""
SELECT window_start, window_end, over_cap, id, epoch_ms(time) AS time_ms, epoch_ms(updated) AS updated_ms
FROM {capped_windows_sql([20_000], _BOUND_SQL)} JOIN {sql.DELIVERIES} ON time >= window_start AND time < window_end"""
