"""Streaming alerts for high-significance events and unreviewed automatic solutions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when

from tremorline import sql
from tremorline.functions.severity import HIGH_SIGNIFICANCE
from tremorline.operators.dedupe import keep_first
from tremorline.operators.geocode import Gazetteer
from tremorline.scratch import cached, materialize, new_scratch_path
from tremorline.session import run_concurrently
from tremorline.sources.dataset import read_gazetteer
from tremorline.sources.tables import BatchTable, Table
from tremorline.streaming.jobs import StreamJob, replay_deliveries

REVIEW_PERIOD = timedelta(days=7)
_ALERT_TIE_BREAK = ("sig", "mag", "time", "latitude", "longitude")


class HighAlerts(StreamJob):
    """Emits one alert per event, on its first high-significance delivery. Deliveries must arrive in order."""

    columns = ("id", "delivered_at", *_ALERT_TIE_BREAK)

    def __init__(self, spark: SparkSession, root: str, gazetteer: Gazetteer):
        super().__init__(spark, root)
        self._gazetteer = gazetteer
        self._alerts = Table(
            spark,
            f"{root}/alerts",
            "id string, delivered_at timestamp_ntz, time timestamp_ntz, sig bigint, mag double, country_code string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            col("id").isNotNull() & (col("sig") >= HIGH_SIGNIFICANCE)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicate = partial(
            keep_first,
            keys=["id"],
            order=["delivered_at", *map(desc, _ALERT_TIE_BREAK)],
        )
        with cached(batch_df):
            new_alerts_df = self._gazetteer.with_country(
                self._alerts.unseen(batch_df, choose=deduplicate)
            )
            self._alerts.append(new_alerts_df.drop("latitude", "longitude"))

    def read(self) -> DataFrame:
        return self._alerts.read()


class ReviewWatch(StreamJob):
    """Matches each event's first automatic solution with a subsequent human review within ``REVIEW_PERIOD``.

    All reviews are retained, because a late-arriving automatic solution could match any of them.
    """

    columns = ("id", "status", "delivered_at")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._reviews = BatchTable(
            spark,
            f"{root}/reviews",
            "id string, delivered_at timestamp_ntz",
            merge=lambda df: df.distinct(),
        )
        self._waits = BatchTable(
            spark,
            f"{root}/waits",
            "id string, automatic_at timestamp_ntz, reviewed_at timestamp_ntz",
            merge=lambda df: keep_first(
                df, ["id"], ["automatic_at", asc_nulls_last("reviewed_at")]
            ),
        )
        self._clock = BatchTable(
            spark,
            f"{root}/clock",
            "delivered_at timestamp_ntz",
            merge=lambda df: df.agg(F.max("delivered_at").alias("delivered_at")),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.dropna(subset="id")
        automatic_df = valid_df.filter(col("status") == "automatic").select(
            "id", "delivered_at"
        )
        reviewed_df = valid_df.filter(col("status") == "reviewed").select(
            "id", "delivered_at"
        )
        run_concurrently(
            self.spark,
            lambda: self._waits.update(
                batch_id, self._news(automatic_df, reviewed_df, batch_id)
            ),
            lambda: self._reviews.update(batch_id, reviewed_df),
            lambda: self._clock.update(batch_id, self._clock.merge(batch_df)),
        )

    def read(self) -> DataFrame:
        """Return each event's ``state`` as of the latest delivery: reviewed, waiting or overdue."""
        is_overdue = self._clock.read().scalar() > col("automatic_at") + lit(
            REVIEW_PERIOD
        )
        state = (
            when(col("reviewed_at").isNotNull(), "reviewed")
            .when(is_overdue, "overdue")
            .otherwise("waiting")
        )
        return self._waits.read().withColumn("state", state)

    def _news(
        self, automatic_df: DataFrame, reviewed_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return a batch's state changes: new automatic solutions, and on-time review matches for its events."""
        pending_df = automatic_df.withColumnRenamed("delivered_at", "automatic_at")
        previous_df = self._waits.changes_near(
            reviewed_df.select("id"), before=batch_id
        ).select("id", "automatic_at")
        first_automatic_df = materialize(
            previous_df.union(pending_df)
            .groupBy("id")
            .agg(F.min("automatic_at").alias("automatic_at"))
        )
        candidate_reviews_df = self._reviews.changes_near(
            automatic_df.select("id"), before=batch_id
        ).union(reviewed_df)
        is_on_time = col("reviewed_at").between(
            col("automatic_at"), col("automatic_at") + lit(REVIEW_PERIOD)
        )
        matched_df = (
            candidate_reviews_df.withColumnRenamed("delivered_at", "reviewed_at")
            .join(first_automatic_df, "id")
            .filter(is_on_time)
        )
        return pending_df.unionByName(matched_df, allowMissingColumns=True)


def stream_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return all emitted alerts."""
    return replay_deliveries(
        HighAlerts(
            spark, new_scratch_path(spark, "alerts"), read_gazetteer(spark, data_dir)
        ),
        data_dir,
    )


def stream_review_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the review state of each event with an automatic solution."""
    return replay_deliveries(
        ReviewWatch(spark, new_scratch_path(spark, "review-watch")), data_dir
    )


_FIRST_HIGH_SQL = sql.latest(
    sql.DELIVERIES,
    ("-epoch_us(delivered_at)", "sig", "mag", "time", "latitude", "longitude"),
    "sig >= 500",
)

STREAM_HIGH_ALERTS_SQL = f"""
SELECT id, delivered_at, time, sig, mag, country_code
FROM {sql.gold(_FIRST_HIGH_SQL)}"""

STREAM_REVIEW_WAIT_SQL = f"""
SELECT a.id, automatic_at, min(delivered_at) AS reviewed_at,
       CASE WHEN min(delivered_at) IS NOT NULL THEN 'reviewed'
            WHEN (SELECT max(delivered_at) FROM feed_features) > automatic_at + INTERVAL 7 DAY THEN 'overdue'
            ELSE 'waiting' END AS state
FROM (SELECT id, min(delivered_at) AS automatic_at FROM {sql.DELIVERIES}
      WHERE id IS NOT NULL AND status = 'automatic' GROUP BY id) a
LEFT JOIN {sql.DELIVERIES} r
    ON r.id = a.id AND status = 'reviewed' AND delivered_at BETWEEN automatic_at AND automatic_at + INTERVAL 7 DAY
GROUP BY a.id, automatic_at"""
