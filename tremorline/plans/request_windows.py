"""Request sizing: count feed features per day and window, and split the history into request windows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline import sql
from tremorline.operators.windows import (
    WINDOW,
    count_by_day,
    count_by_window,
    split_range_into_windows,
    running_counts,
)
from tremorline.settings import REQUEST_LIMIT, RUN_DATE, SEED_DATE
from tremorline.sources.dataset import read_deliveries, read_table


def window_event_counts(
    spark: SparkSession, data_dir: str, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Count the feed's features in each requested window and flag windows that reach ``limit``."""
    windows = read_table(spark, data_dir, "feed_responses").select(*WINDOW).distinct()
    window_counts = count_by_window(
        count_by_day(read_deliveries(spark, data_dir)), windows
    )
    return window_counts.withColumn("over_cap", col("feature_count") >= limit)


def running_daily_count(
    spark: SparkSession, data_dir: str, start: date = SEED_DATE, end: date = RUN_DATE
) -> DataFrame:
    """Return the feed's daily feature counts and their running total."""
    return running_counts(count_by_day(read_deliveries(spark, data_dir)), start, end)


def capped_windows(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (200, REQUEST_LIMIT, 2_000_000),
    start: date = SEED_DATE,
    end: date = RUN_DATE,
) -> DataFrame:
    """Return the request windows needed for a full reload under each limit in ``caps``."""
    return split_range_into_windows(
        count_by_day(read_deliveries(spark, data_dir)), start, end, caps
    )


def capped_windows_sql(caps: Sequence[int], end: str) -> str:
    """Build a recursive query that splits the range from the seed date to ``end`` into windows, day by day."""
    return f"""(
    WITH RECURSIVE daily AS MATERIALIZED (
        SELECT day, count(time) AS features FROM {sql.days("DATE '2020-01-01'", f"{end} - 1")}
        LEFT JOIN {sql.DELIVERIES} ON time::DATE = day GROUP BY day),
    walk AS (
        SELECT unnest({list(caps)})::BIGINT AS cap, day, day AS window_start, features AS total
        FROM daily WHERE day = '2020-01-01'
        UNION ALL
        SELECT cap, daily.day, if(total + features < cap, window_start, daily.day),
               if(total + features < cap, total + features, features)
        FROM walk JOIN daily ON daily.day = walk.day + 1)
    SELECT cap, window_start, max(day) + 1 AS window_end, max(total) AS feature_count, max(total) >= cap AS over_cap
    FROM walk GROUP BY cap, window_start)"""


CAPPED_WINDOWS_SQL = f"""SELECT * FROM {capped_windows_sql((200, 20_000, 2_000_000), "DATE '2024-07-01'")}"""

WINDOW_EVENT_COUNTS_SQL = f"""
SELECT window_start, window_end, count(time) AS feature_count, count(time) >= 20000 AS over_cap
FROM (SELECT DISTINCT window_start, window_end FROM feed_responses)
LEFT JOIN {sql.DELIVERIES} ON time >= window_start AND time < window_end
GROUP BY window_start, window_end"""

RUNNING_DAILY_COUNT_SQL = f"""
SELECT day, count(time) AS feature_count, (sum(count(time)) OVER (ORDER BY day))::BIGINT AS running_count
FROM {sql.days("DATE '2020-01-01'", "DATE '2024-06-30'")} LEFT JOIN {sql.DELIVERIES} ON time::DATE = day
GROUP BY day"""
