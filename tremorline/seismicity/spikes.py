"""Detect spikes in a grid cell's daily event count relative to the preceding month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_date, zeroifnull

from tremorline import sql
from tremorline.functions.geometry import grid_cell, has_valid_coordinates
from tremorline.functions.instants import day_of
from tremorline.sources.dataset import read_silver


def find_spikes(
    events: DataFrame, min_events: int = 5, factor: int = 10, prior_days: int = 30
) -> DataFrame:
    """Find days when a one-degree cell's count reaches ``min_events`` and ``factor`` times its trailing daily mean."""
    daily = (
        events.dropna(subset=["id", "time"])
        .filter(has_valid_coordinates())
        .groupBy(*grid_cell(1), day_of("time").alias("day"))
        .agg(count_distinct("id").alias("event_count"), F.max("mag").alias("max_mag"))
    )
    trailing_window = (
        Window.partitionBy("cell_lat", "cell_lon")
        .orderBy(unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    event_count = col("event_count")
    prior_count = zeroifnull(F.sum("event_count").over(trailing_window)).alias(
        "prior_count"
    )
    with_baseline = daily.select(
        "cell_lat", "cell_lon", "day", event_count, prior_count, "max_mag"
    )
    return with_baseline.filter(
        (event_count >= min_events)
        & (event_count * prior_days >= factor * col("prior_count"))
    )


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity spikes in the stored events."""
    return find_spikes(read_silver(spark, data_dir))


ACTIVITY_SPIKES_SQL = f"""
WITH daily AS (
    SELECT {sql.grid_cell(1)}, time::DATE AS day, count(DISTINCT id) AS event_count, max(mag) AS max_mag
    FROM stored_events WHERE id IS NOT NULL AND time IS NOT NULL AND {sql.VALID_COORDINATES} GROUP BY ALL)
SELECT d.cell_lat, d.cell_lon, d.day, d.event_count, coalesce(sum(p.event_count), 0)::BIGINT AS prior_count, d.max_mag
FROM daily d LEFT JOIN daily p
    ON p.cell_lat = d.cell_lat AND p.cell_lon = d.cell_lon AND p.day BETWEEN d.day - 30 AND d.day - 1
GROUP BY ALL HAVING d.event_count >= 5 AND 3 * d.event_count >= prior_count"""
