"""Apply each event's latest revision and detect stale rows in the insert-only silver table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tremorline import sql
from tremorline.functions.geometry import (
    great_circle_km,
    has_valid_coordinates,
    unit_vector,
)
from tremorline.functions.instants import month_label
from tremorline.functions.severity import sig_class
from tremorline.operators.dedupe import REVISION_ORDER, dedupe_events
from tremorline.operators.filters import in_months, split_by_time
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.refine import to_silver
from tremorline.plans.gold import align_gold, load_all_gold
from tremorline.plans.lake import Lake, lake_over, scratch_lake
from tremorline.plans.silver import load_silver
from tremorline.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from tremorline.scratch import materialize
from tremorline.settings import RUN_DATE, DELETED_STATUS
from tremorline.sources.dataset import (
    read_deliveries,
    read_gazetteer,
    read_silver,
    read_table,
)

_SOLUTION_ORDER = ("updated", "mag", "sig", "latitude", "longitude")


def _find_affected_events(
    stored: DataFrame, withdrawals: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per id that needs a change in silver, with its existing partitions in ``months``.

    An id is affected if its latest delivery must be applied (``wins``) or it has rows to remove: duplicates, withdrawn
    rows or rows with a null id. ``stored`` is true unless the id is new or a withdrawal is newer than its rows.
    """
    versions = stored.select("id", "updated", "event_month", lit(True).alias("stored"))
    versions = versions.unionByName(
        withdrawals.withColumn("stored", lit(False)), allowMissingColumns=True
    )
    current_state = versions.groupBy("id").agg(
        F.max(struct("updated", "stored")).alias("known"),
        F.max(when(~col("stored"), struct("updated"))).alias("withdrawal"),
        count_if("stored").alias("copies"),
        collect_set("event_month").alias("months"),
    )
    is_withdrawn = col("withdrawal").isNotNull() & col("withdrawal.updated").eqNullSafe(
        col("known.updated")
    )
    has_rows_to_remove = col("copies") > when(
        col("id").isNull() | is_withdrawn, 0
    ).otherwise(1)

    incoming = dedupe_events(deliveries, [*REVISION_ORDER, "status"]).withColumn(
        "offered", lit(True)
    )
    is_newer = coalesce(
        col("updated") > col("known.updated"), col("updated").isNotNull()
    )
    should_apply = col("offered").isNotNull() & (col("known").isNull() | is_newer)
    affected = incoming.join(current_state, "id", "full").filter(
        should_apply | has_rows_to_remove
    )
    return affected.select(
        *SILVER_COLUMNS, "status", "known.stored", "months", should_apply.alias("wins")
    )


def apply_revisions(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Upsert new events and newer revisions into silver, and delete withdrawn events.

    A revision is applied if its id is new, or if it is newer than the id's stored row or withdrawal. Withdrawals are
    recorded as tombstones, even for events that were never stored, so that later loads exclude those events.

    Returns the table with an ``action`` column: "inserted" or "updated" for the last change this job made to a
    row, or "kept" if it made none. Reapplying the same deliveries is idempotent.
    Unaffected month partitions are copied without a shuffle.
    """
    silver = lake.silver.widened("action string")
    stored = silver.read()
    lake.set_null_ids_aside(
        stored.unionByName(deliveries, allowMissingColumns=True), "silver"
    )
    affected = materialize(
        _find_affected_events(stored, lake.withdrawals.read(), deliveries)
    )
    changes = affected.filter("wins")

    # Write tombstones first, so that if the run fails afterwards, the next run completes the deletes.
    is_withdrawal = col("status").eqNullSafe(DELETED_STATUS)
    lake.withdrawals.append(changes.filter(is_withdrawal).select("id", "updated"))
    action = when(col("stored"), "updated").otherwise("inserted")
    upserts = changes.filter(~is_withdrawal).select(
        *SILVER_COLUMNS, action.alias("action")
    )
    in_affected_month = in_months(
        affected.select(explode("months")).union(
            upserts.select(month_label(col("time")))
        )
    )
    active_events = lake.still_standing(
        dedupe_events(stored.filter(in_affected_month), [*REVISION_ORDER, "action"])
    )
    unchanged = active_events.join(changes, "id", "left_anti").fillna(
        {"action": "kept"}
    )
    silver.replace(
        upserts.unionByName(unchanged),
        copied=stored.filter(~in_affected_month).fillna({"action": "kept"}),
    )
    return silver.read().drop("event_month")


def sync_revisions(
    lake: Lake, deliveries: DataFrame, gazetteer: Gazetteer, run_date: date
) -> None:
    """Propagate revisions and withdrawals through silver to gold, then publish. Revised events are re-enriched."""
    apply_revisions(lake, deliveries)
    align_gold(lake, gazetteer, run_date)
    lake.publish()


def find_stale_events(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return stored events that have a newer feed revision, with both versions and the distance between epicenters."""
    stored = dedupe_events(silver, _SOLUTION_ORDER).alias("stored")
    feed = dedupe_events(deliveries, _SOLUTION_ORDER).alias("feed")
    sides = ("stored", "feed")
    stored_coords, feed_coords = (
        (f"{side}.latitude", f"{side}.longitude") for side in sides
    )
    moved_km = when(
        has_valid_coordinates(*stored_coords) & has_valid_coordinates(*feed_coords),
        great_circle_km(unit_vector(*stored_coords), unit_vector(*feed_coords)),
    )
    revised = stored.join(feed, "id").filter(
        col("feed.updated") > col("stored.updated")
    )
    return revised.select(
        "id",
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("updated", "mag")
            for side in sides
        ),
        *(sig_class(f"{side}.sig").alias(f"{side}_class") for side in sides),
        moved_km.alias("moved_km"),
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all delivered features to silver rows, deduplicated to one per event."""
    return to_silver(read_table(spark, data_dir, "feed_features"))


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feed revisions to silver and return the updated table."""
    return apply_revisions(
        lake_over(spark, data_dir),
        read_deliveries(spark, data_dir, "properties.status"),
    )


def gold_revision_sync(
    spark: SparkSession,
    data_dir: str,
    first_batch_cutoff: date = date(2024, 6, 24),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return gold after two revision batches and another regular load, which does not reinsert withdrawn events."""
    lake = scratch_lake(spark)
    gazetteer = read_gazetteer(spark, data_dir)

    def load_stored_events() -> None:
        load_silver(lake, read_silver(spark, data_dir))
        load_all_gold(lake, gazetteer, run_date)

    load_stored_events()
    deliveries = read_deliveries(spark, data_dir, "delivered_at", "properties.status")
    for batch in split_by_time(deliveries, "delivered_at", [first_batch_cutoff]):
        sync_revisions(lake, batch, gazetteer, run_date)
    load_stored_events()
    return lake.gold.read().select(*GOLD_COLUMNS)


def stale_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events left stale by insert-only loading."""
    return find_stale_events(
        read_silver(spark, data_dir), read_deliveries(spark, data_dir)
    )


LATEST_EVENTS_SQL = f"SELECT {sql.SILVER} FROM {sql.latest(sql.DELIVERIES)}"

REVISION_UPSERT_SQL = f"""
WITH held AS {sql.latest("stored_events")},
winners AS (
    SELECT f.*, if(s.id IS NULL, 'inserted', 'updated') AS action
    FROM {sql.latest(sql.DELIVERIES, (*sql.LATEST_REVISION_ORDER, "status"))} f LEFT JOIN held s ON s.id = f.id
    WHERE s.id IS NULL OR f.updated > coalesce(s.updated, '-infinity'))
SELECT {sql.SILVER}, action FROM winners WHERE status IS DISTINCT FROM 'deleted'
UNION ALL SELECT *, 'kept' FROM held ANTI JOIN winners USING (id)"""


def _apply_revisions_sql(state: str, batch_predicate: str) -> str:
    """Build SQL that merges a batch of deliveries into ``state``, keeping withdrawals as rows with status "deleted"."""
    incoming = sql.latest(
        sql.DELIVERIES, (*sql.LATEST_REVISION_ORDER, "status"), batch_predicate
    )
    combined = f"(SELECT *, true AS held FROM {state} UNION ALL SELECT {sql.SILVER}, status, false FROM {incoming})"
    return f"(SELECT * EXCLUDE (held) FROM {sql.latest(combined, ('updated', 'held'))})"


GOLD_REVISION_SYNC_SQL = f"""
WITH at_first AS (SELECT *, NULL::VARCHAR AS status FROM {sql.latest("stored_events")}),
midway AS {_apply_revisions_sql("at_first", "delivered_at < '2024-06-24'")},
at_last AS {_apply_revisions_sql("midway", "delivered_at >= '2024-06-24'")}
SELECT * EXCLUDE (status) FROM {sql.gold("at_last")} WHERE status IS DISTINCT FROM 'deleted'"""

_PLACED_SQL = sql.latest(
    f"(SELECT *, {sql.VALID_COORDINATES} AS placed FROM {{}})",
    ("updated", "mag", "sig", "latitude", "longitude"),
)

STALE_STORED_EVENTS_SQL = f"""
SELECT id, s.updated AS stored_updated, f.updated AS feed_updated, s.mag AS stored_mag, f.mag AS feed_mag,
       {sql.sig_class("s.sig")} AS stored_class, {sql.sig_class("f.sig")} AS feed_class,
       CASE WHEN s.placed AND f.placed THEN {sql.km("s", "f")} END AS moved_km
FROM {_PLACED_SQL.format("stored_events")} s
JOIN {_PLACED_SQL.format(sql.DELIVERIES)} f USING (id)
WHERE f.updated > s.updated"""
