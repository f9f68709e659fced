"""Seismic exposure metrics for each place in the gazetteer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tremorline import sql
from tremorline.functions.geometry import unit_vector
from tremorline.functions.severity import event_metrics
from tremorline.operators.proximity import (
    REBALANCE_ONLY,
    SearchRange,
    pair_distance_km,
    near_pairs,
)
from tremorline.scratch import materialize
from tremorline.seismicity.catalogue import located_events, located_events_sql
from tremorline.sources.dataset import read_silver, read_table

MIN_EXPOSURE_MAG = 4


def compute_exposure(
    places: DataFrame, events: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Return every place with the count, maximum magnitude and minimum distance of events within ``radius_km``."""
    point_columns = [*unit_vector(), lit(0).cast("bigint").alias("t")]
    epicentres = events.groupBy("latitude", "longitude").agg(*event_metrics())
    epicentres = materialize(
        epicentres.select("event_count", "max_mag", *point_columns)
    )
    pairs = near_pairs(
        places.select("place_id", *point_columns),
        epicentres,
        SearchRange(radius_km),
        crowding=REBALANCE_ONLY,
    )
    exposure = pairs.groupBy("place_id").agg(
        F.sum("near_event_count").alias("event_count"),
        F.max("near_max_mag").alias("max_mag"),
        F.min(pair_distance_km()).alias("nearest_km"),
    )
    place_countries = places.select("place_id", col("cc").alias("country_code"))
    return place_countries.join(exposure, "place_id", "left").fillna({"event_count": 0})


def place_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored events of magnitude 4 or more within 100 km of each place in the gazetteer."""
    return compute_exposure(
        read_table(spark, data_dir, "places"),
        located_events(read_silver(spark, data_dir), MIN_EXPOSURE_MAG),
    )


PLACE_EXPOSURE_SQL = f"""
SELECT place_id, cc AS country_code, {sql.EVENT_METRICS}, min({sql.km("p", "e")}) FILTER (id IS NOT NULL) AS nearest_km
FROM places p LEFT JOIN {located_events_sql(4)} e
    ON e.latitude BETWEEN p.latitude - 1 AND p.latitude + 1 AND {sql.km("p", "e")} <= 100
GROUP BY place_id, cc"""
