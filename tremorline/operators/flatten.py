"""Flatten nested GeoJSON features into the silver schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline

from tremorline.functions.geojson import parse_feature
from tremorline.functions.instants import from_epoch_millis
from tremorline.schemas import SILVER_PROPERTIES


def split_coordinates(coordinates: Column) -> list[Column]:
    """Extract elements 0, 1 and 2 as longitude, latitude and elevation; null where the array is too short."""
    names = ("longitude", "latitude", "elevation")
    return [get(coordinates, index).alias(name) for index, name in enumerate(names)]


def parse_epoch_millis(
    df: DataFrame, columns: Sequence[str] = ("time", "updated")
) -> DataFrame:
    """Convert columns from epoch milliseconds to timestamps."""
    return df.withColumns({name: from_epoch_millis(name) for name in columns})


def flatten_features(features: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Flatten parsed features into silver columns, preceded by ``passthrough_cols``. No rows are dropped."""
    flattened_df = features.select(
        *passthrough_cols,
        "id",
        *split_coordinates(col("geometry.coordinates")),
        *(f"properties.{name}" for name in SILVER_PROPERTIES),
    )
    return parse_epoch_millis(
        flattened_df.withColumnRenamed("place", "place_description")
    )


def flatten_raw_features(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the JSON strings in the ``feature`` column and flatten them into silver columns."""
    # Unlike a projection, a generator blocks filter pushdown, which would parse the JSON a second time.
    return flatten_features(
        raw_df.select(*passthrough_cols, inline(array(parse_feature("feature")))),
        *passthrough_cols,
    )
