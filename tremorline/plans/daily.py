"""The daily incremental load from the feed to the report, and catch-up runs for missed days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tremorline import sql
from tremorline.operators.calendars import date_spine
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.windows import single_day_windows
from tremorline.plans.gold import load_recent_gold
from tremorline.plans.lake import Lake, lake_over
from tremorline.plans.silver import load_bronze_day
from tremorline.schemas import GOLD_COLUMNS
from tremorline.settings import LOOKBACK_DAYS, RUN_DATE
from tremorline.sources.dataset import read_gazetteer, read_table
from tremorline.sources.feeds import Feed, RecordedFeed


def load_previous_day(lake: Lake, feed: Feed, run_date: date) -> None:
    """Land the day before the run date in bronze and insert its new events into silver."""
    yesterday = run_date - timedelta(days=1)
    feed.land(single_day_windows(lake.spark, yesterday, run_date), lake.bronze)
    load_bronze_day(lake, yesterday)


def _finish_run(
    lake: Lake, gazetteer: Gazetteer, run_date: date, lookback_days: int
) -> None:
    load_recent_gold(lake, gazetteer, run_date, lookback_days)
    lake.publish()
    lake.finished_runs.append(
        date_spine(lake.spark, run_date, run_date).toDF("run_date")
    )


def run_daily(
    lake: Lake,
    feed: Feed,
    gazetteer: Gazetteer,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Ingest the previous day, load the lookback window into gold and publish it. Every step is idempotent."""
    load_previous_day(lake, feed, run_date)
    _finish_run(lake, gazetteer, run_date, lookback_days)


def catch_up(
    lake: Lake,
    feed: Feed,
    gazetteer: Gazetteer,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Run, in order, the daily loads from ``first_date`` to ``last_date`` that are unfinished or missing from bronze.

    A finished run repeats its gold step only if it landed new data, because rows from a later, failed run would
    otherwise be attributed to its run date.
    """
    unfinished_dates = {
        row.day
        for row in date_spine(lake.spark, first_date, last_date)
        .subtract(lake.finished_runs.read())
        .collect()
    }
    missing_windows = lake.bronze.lacking(
        single_day_windows(lake.spark, first_date - timedelta(days=1), last_date)
    )
    for run_date in sorted(
        unfinished_dates | {row.window_end for row in missing_windows.collect()}
    ):
        previous_landings = set(lake.bronze.landings())
        load_previous_day(lake, feed, run_date)
        if (
            run_date in unfinished_dates
            or set(lake.bronze.landings()) - previous_landings
        ):
            _finish_run(lake, gazetteer, run_date, lookback_days)


def daily_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run one daily load against the collectors' recorded responses and return the gold table."""
    lake = lake_over(spark, data_dir)
    feed = RecordedFeed(read_table(spark, data_dir, "feed_responses"))
    run_daily(lake, feed, read_gazetteer(spark, data_dir), run_date)
    return lake.gold.read().select(*GOLD_COLUMNS)


def daily_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_date: date = RUN_DATE - timedelta(days=2),
    last_date: date = RUN_DATE,
) -> DataFrame:
    """Return the gold table after several daily runs, the second of which stops after silver and is retried."""
    lake = lake_over(spark, data_dir)
    gazetteer = read_gazetteer(spark, data_dir)
    feed = RecordedFeed(read_table(spark, data_dir, "feed_responses"))
    run_daily(lake, feed, gazetteer, first_date)
    load_previous_day(lake, feed, first_date + timedelta(days=1))
    catch_up(lake, feed, gazetteer, first_date, last_date)
    return lake.gold.read().select(
        "id", "run_date", "time", "updated", "mag", "sig", "country_code", "sig_class"
    )


def _daily_runs_sql(*run_dates: str) -> str:
    """Build the SQL for the gold table, including ``run_date``, after daily runs on the given dates."""
    ctes = [
        "silver_0 AS (SELECT * FROM stored_events)",
        "gold_0 AS (SELECT *, NULL::DATE AS run_date FROM stored_events WHERE false)",
    ]
    for i, day in enumerate(run_dates):
        window_filter = f"window_start = DATE '{day}' - 1 AND window_end = DATE '{day}'"
        responses = sql.greatest(
            sql.VALID_RESPONSES,
            "collector_id",
            ("fetched_at", "response_id"),
            window_filter,
        )
        fetched = sql.unseen(sql.flat_features(responses), f"silver_{i}")
        recent = sql.unseen(
            f"(SELECT * FROM silver_{i + 1} WHERE time > DATE '{day}' - 7)", f"gold_{i}"
        )
        ctes.append(f"silver_{i + 1} AS (SELECT * FROM silver_{i} UNION ALL {fetched})")
        ctes.append(
            f"gold_{i + 1} AS (SELECT * FROM gold_{i} UNION ALL SELECT *, DATE '{day}' FROM {recent})"
        )
    return (
        f"(WITH {', '.join(ctes)} SELECT * FROM {sql.gold(f'gold_{len(run_dates)}')})"
    )


DAILY_LOAD_SQL = f"SELECT * EXCLUDE (run_date) FROM {_daily_runs_sql('2024-07-01')}"

DAILY_CATCH_UP_SQL = f"""
SELECT id, run_date, time, updated, mag, sig, country_code, sig_class
FROM {_daily_runs_sql("2024-06-29", "2024-06-30", "2024-07-01")}"""
