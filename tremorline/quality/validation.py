"""Validate delivered features and quarantine invalid ones with their validation errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, trim, when

from tremorline import sql
from tremorline.functions.severity import MAGNITUDE_RANGE
from tremorline.operators.flatten import split_coordinates
from tremorline.schemas import FEED_FEATURES_SCHEMA
from tremorline.scratch import new_scratch_path
from tremorline.session import run_concurrently
from tremorline.sources.dataset import read_table
from tremorline.sources.tables import Table


def feature_validation_errors() -> Column:
    """Return the comma-separated names of a feature's failed checks, or an empty string if it is valid."""
    longitude, latitude, _ = split_coordinates(col("geometry.coordinates"))
    properties = col("properties")
    checks = {
        "no_id": col("id").isNull() | (trim("id") == ""),
        "no_time": properties["time"].isNull(),
        "no_point": longitude.isNull() | latitude.isNull(),
        "point_range": (F.abs(longitude) > 180) | (F.abs(latitude) > 90),
        "mag_range": ~properties["mag"].between(*MAGNITUDE_RANGE),
        "no_sig": properties["sig"].isNull(),
        "early_update": properties["updated"] < properties["time"],
    }
    return concat_ws(",", *(when(failed, name) for name, failed in checks.items()))


class FeatureValidator:
    """Routes each feature to exactly one of two tables: accepted unchanged, or quarantined with ``problems``."""

    def __init__(self, spark: SparkSession, root: str):
        self.accepted = Table(spark, f"{root}/accepted", FEED_FEATURES_SCHEMA)
        self.quarantine = Table(
            spark, f"{root}/quarantine", f"{FEED_FEATURES_SCHEMA}, problems string"
        )

    def check(self, features: DataFrame) -> None:
        """Validate the features, overwrite both tables, and verify that input and output row counts match."""
        validated = features.withColumn("problems", feature_validation_errors())
        is_valid = col("problems") == ""
        run_concurrently(
            features.sparkSession,
            lambda: self.accepted.replace(validated.filter(is_valid).drop("problems")),
            lambda: self.quarantine.replace(validated.filter(~is_valid)),
        )
        input_count = features.count()
        output_count = self.accepted.read().count() + self.quarantine.read().count()
        if output_count != input_count:
            raise RuntimeError(
                f"{input_count} features were checked, but {output_count} were written."
            )


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all delivered features and return the quarantined rows."""
    validator = FeatureValidator(spark, new_scratch_path(spark, "validation"))
    validator.check(read_table(spark, data_dir, "feed_features"))
    return validator.quarantine.read().select("id", "net", "delivered_at", "problems")


FEATURE_VALIDATION_SQL = f"""
SELECT id, net, delivered_at,
       concat_ws(',', if(coalesce(trim(id, ' '), '') = '', 'no_id', NULL), if(time IS NULL, 'no_time', NULL),
                 if(longitude + latitude IS NULL, 'no_point', NULL), if(NOT ({sql.VALID_COORDINATES}), 'point_range', NULL),
                 if(mag < -2 OR mag > 10, 'mag_range', NULL), if(sig IS NULL, 'no_sig', NULL),
                 if(updated < time, 'early_update', NULL)) AS problems
FROM {sql.DELIVERIES} WHERE problems <> ''"""
