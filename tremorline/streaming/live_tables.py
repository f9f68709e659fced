"""Streaming jobs that maintain the latest revision of each event and the map summary derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tremorline import sql
from tremorline.operators.dedupe import dedupe_events
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.refine import to_gold
from tremorline.reports.dashboard import BUBBLE_KEYS
from tremorline.scratch import materialize, new_scratch_path
from tremorline.session import run_concurrently
from tremorline.settings import DELETED_STATUS
from tremorline.sources.dataset import read_gazetteer
from tremorline.sources.tables import BatchTable
from tremorline.streaming.jobs import StreamJob, replay_deliveries

_REVISION_ORDER = ("updated", "time", "mag", "sig", "status")
_MAP_REVISION_ORDER = ("updated", "mag", "sig", "latitude", "longitude", "status")


class LatestRevisions(StreamJob):
    """Maintain one row per event id with its latest revision and delivery count."""

    columns = ("id", *_REVISION_ORDER)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._revisions = BatchTable(
            spark,
            f"{root}/revisions",
            """id string, updated timestamp_ntz, time timestamp_ntz, mag double, sig bigint, status string,
               deliveries bigint""",
            merge=lambda df: dedupe_events(
                df, _REVISION_ORDER, F.sum("deliveries").alias("deliveries")
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._revisions.update(
            batch_id,
            dedupe_events(batch_df, _REVISION_ORDER, count("*").alias("deliveries")),
        )

    def read(self) -> DataFrame:
        return self._revisions.read().select(
            "id", "time", "updated", "mag", "sig", "status", "deliveries"
        )


def _sum_count_deltas(moves: DataFrame) -> DataFrame:
    counts_df = moves.groupBy(*BUBBLE_KEYS, "mag").agg(F.sum("events").alias("events"))
    return counts_df.filter(col("events") != 0)


class LiveMap(StreamJob):
    """Maintain the map summary incrementally, retracting an event's previous revision and adding the new one.

    A max aggregate does not support retraction, so the stored summary counts events per bubble and magnitude.
    """

    columns = ("id", *_MAP_REVISION_ORDER)

    def __init__(self, spark: SparkSession, root: str, gazetteer: Gazetteer):
        super().__init__(spark, root)
        self._gazetteer = gazetteer
        self._placements = BatchTable(
            spark,
            f"{root}/placements",
            """id string, updated timestamp_ntz, mag double, sig bigint, latitude double, longitude double,
               status string, country_code string, sig_class string""",
            merge=lambda df: dedupe_events(df, (*_MAP_REVISION_ORDER, *BUBBLE_KEYS)),
        )
        summary_schema = (
            "country_code string, sig_class string, mag double, events bigint"
        )
        self._summary = BatchTable(
            spark, f"{root}/summary", summary_schema, merge=_sum_count_deltas
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._placements.merge(
            self._placements.changes_near(batch_df.select("id"), before=batch_id)
        )
        previous_df = previous_df.select("id", struct("*").alias("old"))
        incoming_df = dedupe_events(batch_df, _MAP_REVISION_ORDER).join(
            previous_df, "id", "left"
        )
        is_newer = struct(*_MAP_REVISION_ORDER) > struct(
            *(f"old.{name}" for name in _MAP_REVISION_ORDER)
        )
        changed_df = materialize(
            to_gold(incoming_df.filter(col("old").isNull() | is_newer), self._gazetteer)
        )
        retractions_df = changed_df.dropna(subset="old").select("old.*")
        upserts_df = changed_df.drop("old")
        deltas_df = retractions_df.withColumn("events", lit(-1)).unionByName(
            upserts_df.withColumn("events", lit(1))
        )
        run_concurrently(
            self.spark,
            lambda: self._summary.update(
                batch_id,
                _sum_count_deltas(
                    deltas_df.filter(~col("status").eqNullSafe(DELETED_STATUS))
                ),
            ),
            lambda: self._placements.update(batch_id, upserts_df),
        )

    def read(self) -> DataFrame:
        bubble_groups = self._summary.read().groupBy(*BUBBLE_KEYS)
        return bubble_groups.agg(
            F.sum("events").alias("event_count"), F.max("mag").alias("max_mag")
        )


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the latest revision of each event."""
    return replay_deliveries(
        LatestRevisions(spark, new_scratch_path(spark, "latest-revisions")), data_dir
    )


def stream_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the map summary."""
    return replay_deliveries(
        LiveMap(
            spark, new_scratch_path(spark, "live-map"), read_gazetteer(spark, data_dir)
        ),
        data_dir,
    )


STREAM_LATEST_REVISION_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS deliveries FROM {sql.DELIVERIES})
SELECT id, time, updated, mag, sig, status, deliveries
FROM {sql.latest("counted", ("updated", "time", "mag", "sig", "status"))}"""

STREAM_MAP_SUMMARY_SQL = f"""
SELECT country_code, sig_class, {sql.EVENT_METRICS}
FROM {sql.gold(sql.latest(sql.DELIVERIES, ("updated", "mag", "sig", "latitude", "longitude", "status")))}
WHERE status IS DISTINCT FROM 'deleted' GROUP BY ALL"""
