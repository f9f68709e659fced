"""Ingest a new gazetteer release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct, when

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.operators.dedupe import keep_max_per_key
from tremorline.operators.geocode import Gazetteer
from tremorline.schemas import PLACES_SCHEMA
from tremorline.scratch import new_scratch_path
from tremorline.sources.dataset import read_gazetteer, read_silver, read_table
from tremorline.sources.tables import Table


def apply_place_edits(places: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest valid upsert or delete for each place. Updated places keep their existing names."""
    is_upsert = col("edit_kind") == "put"
    valid_edits = edits.filter(
        (col("edit_kind") == "drop")
        | (is_upsert & col("cc").isNotNull() & has_valid_coordinates())
    )
    latest_edits = keep_max_per_key(
        valid_edits,
        ["place_id"],
        ["edit_id", "edit_kind", "latitude", "longitude", "cc"],
    )
    upserts = latest_edits.filter(is_upsert).join(
        places.drop("latitude", "longitude", "cc"), "place_id", "left"
    )
    return places.join(latest_edits, "place_id", "left_anti").unionByName(
        upserts.select(*places.columns)
    )


def find_country_changes(
    events: DataFrame, old: Gazetteer, new: Gazetteer
) -> DataFrame:
    """Return events whose country differs between two gazetteers, with ``old_code`` and ``new_code``."""
    geocoded = new.with_country(
        old.with_country(events, name="old_code"), name="new_code"
    )
    # A plain filter would be pushed down below the lookups, evaluating each of them twice.
    changed_codes = when(
        col("old_code") != col("new_code"), array(struct("old_code", "new_code"))
    )
    return geocoded.select(*events.columns, inline(changed_codes))


def gazetteer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the updated gazetteer and return the silver events whose country changes."""
    old_gazetteer = read_gazetteer(spark, data_dir)
    release = Table(spark, new_scratch_path(spark, "gazetteer"), PLACES_SCHEMA)
    release.replace(
        apply_place_edits(
            old_gazetteer.places, read_table(spark, data_dir, "place_edits")
        )
    )
    events = read_silver(spark, data_dir).select("id", "latitude", "longitude")
    return find_country_changes(events, old_gazetteer, Gazetteer(release.read()))


GAZETTEER_REFRESH_SQL = f"""
WITH usable AS (
    SELECT * FROM place_edits WHERE edit_kind = 'drop' OR edit_kind = 'put' AND cc IS NOT NULL AND {sql.VALID_COORDINATES}),
applied AS {sql.greatest("usable", "place_id", ["edit_id"])},
edited AS (
    SELECT place_id, latitude, longitude, cc FROM places ANTI JOIN applied USING (place_id)
    UNION ALL SELECT place_id, latitude, longitude, cc FROM applied WHERE edit_kind = 'put'),
coded AS (SELECT id, latitude, longitude, country_code AS old_code FROM {sql.STORED_GOLD})
SELECT id, latitude, longitude, old_code, country_code AS new_code
FROM {sql.with_nearest_place("coded", "edited")} WHERE old_code <> country_code"""
