"""Readers for the named queries' input dataset, a directory that stores each table as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession

from tremorline import schemas
from tremorline.operators.flatten import flatten_features
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.refine import to_gold

TABLES = {
    "feed_features": schemas.FEED_FEATURES_SCHEMA,
    "feed_responses": schemas.RESPONSES_SCHEMA,
    "feed_counts": schemas.COUNTS_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "stored_events": schemas.SILVER_SCHEMA,
    "places": schemas.PLACES_SCHEMA,
    "place_edits": schemas.PLACE_EDITS_SCHEMA,
    "report_filters": schemas.REPORT_FILTERS_SCHEMA,
    "drill_requests": schemas.DRILL_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_deliveries(
    spark: SparkSession, data_dir: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Read all delivered features as flattened rows, with ``passthrough_cols`` as the leading columns."""
    return flatten_features(
        read_table(spark, data_dir, "feed_features"), *passthrough_cols
    )


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table as stored, including any duplicate or null ids."""
    return read_table(spark, data_dir, "stored_events")


def read_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Build a gazetteer from the dataset's places table."""
    return Gazetteer(read_table(spark, data_dir, "places"))


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all silver rows and enrich them with country and significance class."""
    return to_gold(read_silver(spark, data_dir), read_gazetteer(spark, data_dir))
