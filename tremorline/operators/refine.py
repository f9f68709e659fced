"""Transformations from raw features to silver, and from silver to gold."""

from pyspark.sql import DataFrame

from tremorline.functions.severity import CLASS_BOUNDS, sig_class
from tremorline.operators.dedupe import dedupe_events
from tremorline.operators.flatten import flatten_features
from tremorline.operators.geocode import Gazetteer
from tremorline.schemas import SILVER_COLUMNS


def to_silver(features: DataFrame) -> DataFrame:
    """Flatten and deduplicate features, keeping the latest revision of each event."""
    return dedupe_events(flatten_features(features)).select(*SILVER_COLUMNS)


def classify_significance(
    df: DataFrame, bounds: tuple[int, int] = CLASS_BOUNDS, null_label: str = "High"
) -> DataFrame:
    """Add ``sig_class`` by bucketing ``sig``."""
    return df.withColumn("sig_class", sig_class("sig", bounds, null_label))


def to_gold(silver: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add ``country_code`` and ``sig_class`` to every row."""
    return classify_significance(gazetteer.with_country(silver))
