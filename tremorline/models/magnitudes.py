"""Magnitude models: conversions between scales and the Gutenberg-Richter magnitude-frequency distribution."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    floor,
    lower,
    regr_intercept,
    regr_slope,
    trim,
)

from tremorline import sql
from tremorline.functions.geometry import grid_cell
from tremorline.functions.severity import is_plausible_magnitude
from tremorline.operators.dedupe import keep_max_per_key
from tremorline.seismicity.catalogue import located_events, located_events_sql
from tremorline.sources.dataset import read_deliveries, read_silver


def fit_scale_conversions(deliveries_df: DataFrame, min_events: int = 3) -> DataFrame:
    """Fit a least-squares line for each ordered pair of scales with at least ``min_events`` events measured on both."""
    normalized_df = deliveries_df.withColumn("scale", lower(trim("magType")))
    valid_df = normalized_df.filter(
        col("id").isNotNull() & (col("scale") != "") & is_plausible_magnitude()
    )
    latest_df = keep_max_per_key(valid_df, ["id", "scale"], ["updated", "mag"]).drop(
        "updated"
    )
    # Deduplication leaves an event with one reading for each of its few scales, which bounds the self-join fan-out.
    pairs_df = latest_df.toDF("id", "from_scale", "given").join(
        latest_df.toDF("id", "to_scale", "sought"), "id"
    )
    fits_df = (
        pairs_df.filter(col("from_scale") != col("to_scale"))
        .groupBy("from_scale", "to_scale")
        .agg(
            count("*").alias("pair_count"),
            regr_slope("sought", "given").alias("slope"),
            regr_intercept("sought", "given").alias("intercept"),
            (F.min("given") < F.max("given")).alias("varies"),
        )
    )
    return fits_df.filter((col("pair_count") >= min_events) & col("varies")).drop(
        "varies"
    )


def fit_magnitude_frequency(events_df: DataFrame, min_events: int = 20) -> DataFrame:
    """Estimate the magnitude of completeness and the b-value above it for each 10-degree cell.

    Completeness is the most frequent 0.1-unit bin (maximum curvature). The b-value is the maximum-likelihood slope.
    """
    mag_bin = floor(10 * col("mag") + 0.5).alias("bin")
    histogram_df = (
        events_df.filter(is_plausible_magnitude())
        .groupBy(*grid_cell(10), mag_bin)
        .count()
    )
    window = Window.partitionBy("cell_lat", "cell_lon").orderBy(desc("count"), "bin")
    excess = col("bin") - col("threshold")
    complete_df = histogram_df.withColumn(
        "threshold", first("bin").over(window)
    ).filter(excess >= 0)
    fits_df = complete_df.groupBy("cell_lat", "cell_lon").agg(
        F.sum("count").alias("event_count"),
        (F.min("threshold") / 10).alias("complete_mag"),
        (
            10
            * math.log10(math.e)
            / (F.sum(excess * col("count")) / F.sum("count") + 0.5)
        ).alias("b_value"),
    )
    return fits_df.filter(col("event_count") >= min_events)


def magnitude_scale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear conversions between the feed's magnitude scales."""
    return fit_scale_conversions(read_deliveries(spark, data_dir))


def magnitude_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude of completeness and b-value per grid cell from the silver table."""
    return fit_magnitude_frequency(located_events(read_silver(spark, data_dir)))


MAGNITUDE_SCALE_CONVERSION_SQL = f"""
WITH scaled AS (SELECT id, lower(trim(magType, ' ')) AS scale, updated, mag FROM {sql.DELIVERIES}),
readings AS {sql.greatest("scaled", "id, scale", ("updated", "mag"), "scale <> '' AND mag BETWEEN -2 AND 10")}
SELECT a.scale AS from_scale, b.scale AS to_scale, count(*) AS pair_count,
       regr_slope(b.mag, a.mag) AS slope, regr_intercept(b.mag, a.mag) AS intercept
FROM readings a JOIN readings b ON a.id = b.id AND a.scale <> b.scale
GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT a.mag) > 1"""

MAGNITUDE_FREQUENCY_FIT_SQL = f"""
WITH binned AS (
    SELECT {sql.grid_cell(10)}, floor(10 * mag + 0.5) AS bin FROM {located_events_sql()} WHERE mag BETWEEN -2 AND 10),
thresholds AS (
    SELECT cell_lat, cell_lon, bin AS threshold FROM binned GROUP BY cell_lat, cell_lon, bin
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY count(*) DESC, bin) = 1)
SELECT cell_lat, cell_lon, count(*) AS event_count, threshold / 10 AS complete_mag,
       10 * log10(exp(1)) / (avg(bin) - threshold + 0.5) AS b_value
FROM binned JOIN thresholds USING (cell_lat, cell_lon) WHERE bin >= threshold
GROUP BY cell_lat, cell_lon, threshold HAVING count(*) >= 20"""
