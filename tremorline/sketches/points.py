"""Point sampling for the map and approximate reverse geocoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, least, lit, rint, struct, xxhash64

from tremorline.functions.geometry import grid_cell, has_valid_coordinates
from tremorline.functions.severity import sig_class
from tremorline.operators.dedupe import dedupe_events, keep_top_n_per_key
from tremorline.operators.geocode import Gazetteer
from tremorline.sources.dataset import read_deliveries, read_gazetteer, read_silver

# A point is at most 0.045 degrees from its cell centre, so looking up the centre adds at most 0.09 degrees of error.
_CELLS_PER_DEGREE = 16
_STRATUM_COLUMNS = ["cell_lat", "cell_lon", "sig_class"]


def find_approx_nearest_place(points: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Match each distinct point to a place at most 0.1 degrees farther away than its true nearest place.

    Points are snapped to their cell centre and looked up in the same stage that deduplicates them.
    """
    coord_cols = ["latitude", "longitude"]
    cell_centre = [
        (rint(col(name) * _CELLS_PER_DEGREE) / _CELLS_PER_DEGREE).alias(name)
        for name in coord_cols
    ]
    snapped_points = (
        points.select(*coord_cols)
        .dropna()
        .distinct()
        .select(*cell_centre, struct(*coord_cols).alias("point"))
    )
    return gazetteer.reverse_geocode(snapped_points).select(
        "point.*", "place_id", "country_code"
    )


def stratified_sample(events: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Sample up to ``per_stratum`` events per significance class and 10-degree cell, with sampling weights.

    Events are ranked by a hash of their id, so sampling is uniform within a stratum and deterministic across runs.
    """
    binned = events.select(
        *grid_cell(10), sig_class().alias("sig_class"), "id", "latitude", "longitude"
    )
    sampled = keep_top_n_per_key(
        binned, _STRATUM_COLUMNS, [xxhash64("id"), "id"], per_stratum, rank="pick_no"
    )
    # Safe to broadcast: the grid and the classes allow only about 2,000 strata.
    stratum_sizes = broadcast(binned.groupBy(*_STRATUM_COLUMNS).count())
    weight = (col("count") / least("count", lit(per_stratum))).alias("weight")
    return sampled.join(stratum_sizes, _STRATUM_COLUMNS).select(
        *_STRATUM_COLUMNS, "pick_no", "id", "latitude", "longitude", weight
    )


def approx_nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest place and its country for each distinct point in the feed."""
    return find_approx_nearest_place(
        read_deliveries(spark, data_dir), read_gazetteer(spark, data_dir)
    )


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stored events for the map, keeping sparse areas and rare classes visible."""
    valid_events = read_silver(spark, data_dir).filter(has_valid_coordinates())
    return stratified_sample(
        dedupe_events(valid_events, ("updated", "sig", "latitude", "longitude"))
    )
