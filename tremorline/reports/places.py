"""Reverse geocoding and nearest-place reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, when

from tremorline import sql
from tremorline.functions.geometry import arc_km, has_valid_coordinates
from tremorline.functions.severity import HIGH_SIGNIFICANCE
from tremorline.operators.dedupe import dedupe_events
from tremorline.operators.geocode import GREAT_CIRCLE, Gazetteer
from tremorline.sources.dataset import (
    read_deliveries,
    read_gazetteer,
    read_silver,
    read_table,
)

_POSITION_ORDER = ("updated", "latitude", "longitude")


def compare_distance_metrics(points: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Find each point's nearest place by great-circle distance and flag country mismatches with the planar lookup."""
    great_circle = gazetteer.reverse_geocode(points, GREAT_CIRCLE).withColumnRenamed(
        "distance", "distance_km"
    )
    comparison = gazetteer.with_country(great_circle, name="flat_country_code")
    comparison = comparison.withColumn(
        "flat_country_code", when(has_valid_coordinates(), col("flat_country_code"))
    )
    return comparison.withColumn(
        "differs", col("country_code") != col("flat_country_code")
    )


def find_nearest_towns(
    events: DataFrame, gazetteer: Gazetteer, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest places to each event by great-circle distance, one per row, ranked closest first."""
    matched = gazetteer.with_nearest(events, GREAT_CIRCLE, k)
    # posexplode_outer stops the optimizer from adding an empty-array filter, which would repeat the lookup.
    towns = matched.select(
        "id", posexplode_outer("nearest").alias("index", "town")
    ).dropna(subset="index")
    return towns.select(
        "id",
        (col("index") + 1).alias("position"),
        "town.place_id",
        col("town.cc").alias("country_code"),
        arc_km(col("town.squared_distance")).alias("distance_km"),
    )


def _read_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_silver(spark, data_dir).select("id", "latitude", "longitude")


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest place by planar distance, and its country, for each stored row."""
    geocoded = read_gazetteer(spark, data_dir).reverse_geocode(
        _read_stored_points(spark, data_dir)
    )
    return geocoded.withColumnRenamed("distance", "squared_degrees")


def nearest_place_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``nearest_place``, using the join strategy for gazetteers too large to broadcast."""
    gazetteer = Gazetteer(read_table(spark, data_dir, "places"), broadcast_places=0)
    return gazetteer.reverse_geocode(
        _read_stored_points(spark, data_dir)
    ).withColumnRenamed("distance", "squared_degrees")


def country_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country code of every delivered feature."""
    points = read_deliveries(spark, data_dir, "delivered_at").select(
        "id", "delivered_at", "latitude", "longitude"
    )
    return read_gazetteer(spark, data_dir).with_country(points, "latitude", "longitude")


def nearest_place_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's nearest place by great-circle distance, compared with the default planar lookup."""
    return compare_distance_metrics(
        _read_stored_points(spark, data_dir), read_gazetteer(spark, data_dir)
    )


def nearest_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest places to each high-significance stored event, for use in bulletins."""
    significant = read_silver(spark, data_dir).filter(
        (col("sig") >= HIGH_SIGNIFICANCE) & has_valid_coordinates()
    )
    return find_nearest_towns(
        dedupe_events(significant, _POSITION_ORDER), read_gazetteer(spark, data_dir)
    )


NEAREST_PLACE_SQL = f"""
SELECT id, latitude, longitude, place_id, country_code, distance AS squared_degrees
FROM {sql.with_nearest_place("stored_events")}"""

NEAREST_PLACE_BY_JOIN_SQL = NEAREST_PLACE_SQL

COUNTRY_CODE_LOOKUP_SQL = f"""
SELECT id, delivered_at, latitude, longitude, country_code FROM {sql.with_nearest_place(sql.DELIVERIES)}"""

NEAREST_PLACE_GREAT_CIRCLE_SQL = f"""
WITH flat AS (
    SELECT id, latitude, longitude, country_code AS flat_country_code
    FROM {sql.with_nearest_place("stored_events", where=sql.VALID_COORDINATES)})
SELECT id, latitude, longitude, place_id, country_code, distance AS distance_km, flat_country_code,
       country_code <> flat_country_code AS differs
FROM {sql.with_nearest_place("flat", distance=sql.km, where=sql.VALID_COORDINATES)}"""

NEAREST_TOWNS_SQL = f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance_km, place_id))::INT AS position,
       place_id, cc AS country_code, distance_km
FROM (SELECT id, place_id, cc, {sql.km("e", "p")} AS distance_km
      FROM {sql.latest("stored_events", ("updated", "latitude", "longitude"), f"sig >= 500 AND {sql.VALID_COORDINATES}")} e,
           places p)
QUALIFY position <= 5"""
