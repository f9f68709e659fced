"""The event catalogue used as input to the spatiotemporal analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.operators.dedupe import dedupe_events
from tremorline.operators.proximity import POINT_COLUMNS, with_point
from tremorline.scratch import materialize

_DEDUPE_ORDER = ("updated", "time", "mag", "latitude", "longitude")


def located_events(silver: DataFrame, min_mag: float = float("-inf")) -> DataFrame:
    """Return the latest row per id among those with a time, valid coordinates and a magnitude >= ``min_mag``."""
    return dedupe_events(
        silver.filter(
            col("time").isNotNull() & (col("mag") >= min_mag) & has_valid_coordinates()
        ),
        _DEDUPE_ORDER,
    )


def build_catalogue(silver: DataFrame, min_mag: float = float("-inf")) -> DataFrame:
    """Convert located events to points, materialized because proximity joins read them repeatedly."""
    return materialize(
        with_point(located_events(silver, min_mag)).select(
            "id", "time", "mag", *POINT_COLUMNS
        )
    )


def precedence_key(prefix: str = "") -> Column:
    """Return a sort key that orders events by highest magnitude, then earliest time, then smallest id."""
    mag, event_time, event_id = (col(prefix + column) for column in ("mag", "t", "id"))
    return struct((-mag).alias("weakness"), event_time.alias("t"), event_id.alias("id"))


def located_events_sql(min_mag: float = float("-inf")) -> str:
    predicate = (
        f"time IS NOT NULL AND mag >= '{min_mag}'::DOUBLE AND {sql.VALID_COORDINATES}"
    )
    return sql.latest(
        "stored_events", ("updated", "time", "mag", "latitude", "longitude"), predicate
    )
