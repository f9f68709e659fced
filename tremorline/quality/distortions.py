"""Detect data quality issues that do not fail a load but distort the report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lower, trim, when

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.operators.geocode import Gazetteer
from tremorline.sources.dataset import read_gazetteer, read_silver, read_table


def suggest_coordinate_fixes(events: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return rows with invalid coordinates, with a suggested fix and the country before and after it.

    ``fault`` is ``wrapped`` for a longitude in the 0-360 convention, ``swapped`` if only the reversed pair is valid,
    ``placeholder`` for (0, 0), and ``unusable`` otherwise. The last two have no suggested fix.
    """
    lat = col("latitude")
    lon = col("longitude")
    fault = col("fault")
    fault_type = (
        when((lat == 0) & (lon == 0), "placeholder")
        .when(has_valid_coordinates(), None)
        .when(lat.between(-90, 90) & lon.between(180, 360), "wrapped")
        .when(
            has_valid_coordinates(latitude="longitude", longitude="latitude"), "swapped"
        )
        .otherwise("unusable")
    )
    coordinates = events.select("id", "latitude", "longitude").dropna(
        subset=["latitude", "longitude"]
    )
    corrected_cols = {
        "likely_latitude": when(fault == "wrapped", lat).when(fault == "swapped", lon),
        "likely_longitude": when(fault == "wrapped", lon - 360).when(
            fault == "swapped", lat
        ),
    }
    invalid_events = (
        coordinates.withColumn("fault", fault_type)
        .dropna(subset="fault")
        .withColumns(corrected_cols)
    )
    return gazetteer.with_country(
        gazetteer.with_country(invalid_events),
        *corrected_cols,
        name="likely_country_code",
    )


def find_id_variants(events: DataFrame) -> DataFrame:
    """Return IDs that differ from another only in case or surrounding spaces, with row and variant counts."""
    id_counts = (
        events.dropna(subset="id").groupBy("id").agg(count("*").alias("row_count"))
    )
    normalized = id_counts.select(lower(trim("id")).alias("plain_id"), "*")
    variant_counts = normalized.withColumn(
        "spellings", count("*").over(Window.partitionBy("plain_id"))
    )
    return variant_counts.filter(col("spellings") > 1)


def misplaced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows geocoded from invalid coordinates, with their likely coordinates and country."""
    return suggest_coordinate_fixes(
        read_silver(spark, data_dir), read_gazetteer(spark, data_dir)
    )


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID variants in the feed that cause a single event to be loaded as several."""
    return find_id_variants(read_table(spark, data_dir, "feed_features"))


MISPLACED_EVENTS_SQL = f"""
WITH faulty AS (
    SELECT id, latitude, longitude,
           CASE WHEN {sql.VALID_COORDINATES} THEN 'placeholder'
                WHEN abs(latitude) <= 90 AND longitude BETWEEN 180 AND 360 THEN 'wrapped'
                WHEN abs(latitude) <= 180 AND abs(longitude) <= 90 THEN 'swapped' ELSE 'unusable' END AS fault
    FROM stored_events
    WHERE isfinite(latitude + longitude) AND (NOT ({sql.VALID_COORDINATES}) OR latitude = 0 AND longitude = 0)),
moved AS (
    SELECT id, f.latitude AS north, f.longitude AS east, fault, country_code AS given,
           CASE fault WHEN 'wrapped' THEN f.latitude WHEN 'swapped' THEN f.longitude END AS latitude,
           CASE fault WHEN 'wrapped' THEN f.longitude - 360 WHEN 'swapped' THEN f.latitude END AS longitude
    FROM {sql.with_nearest_place("faulty")} f)
SELECT id, north AS latitude, east AS longitude, fault, m.latitude AS likely_latitude, m.longitude AS likely_longitude,
       given AS country_code, m.country_code AS likely_country_code
FROM {sql.with_nearest_place("moved")} m"""

ID_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(id, ' ')) AS plain_id, id, count(*) AS row_count,
       count(*) OVER (PARTITION BY lower(trim(id, ' '))) AS spellings
FROM feed_features WHERE id IS NOT NULL GROUP BY id QUALIFY spellings > 1"""
