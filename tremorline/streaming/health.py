"""Feed health monitoring: daily delivery volume, latency and completeness per network."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.functions.instants import day_of
from tremorline.scratch import new_scratch_path
from tremorline.sources.tables import BatchTable
from tremorline.streaming.jobs import StreamJob, replay_deliveries

# The maximum delay after the event time for a delivery to count as on time.
MAX_PROMPT_DELAY = timedelta(hours=1)
_METRIC_COLUMNS = ("deliveries", "prompt", "complete")


class FeedHealth(StreamJob):
    """Counts total, on-time and complete (usable for reporting) deliveries per network and UTC delivery date.

    Counts are additive across batches, so deliveries may arrive out of order and arbitrarily late.
    """

    columns = ("id", "net", "delivered_at", "time", "latitude", "longitude", "sig")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._days = BatchTable(
            spark,
            f"{root}/days",
            "net string, day date, deliveries bigint, prompt bigint, complete bigint",
            merge=lambda df: df.groupBy("net", "day").agg(
                *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_complete = (
            col("id").isNotNull()
            & col("time").isNotNull()
            & col("sig").isNotNull()
            & has_valid_coordinates()
        )
        counts_df = batch_df.groupBy("net", day_of("delivered_at").alias("day")).agg(
            count("*").alias("deliveries"),
            count_if(col("delivered_at") - col("time") <= lit(MAX_PROMPT_DELAY)).alias(
                "prompt"
            ),
            count_if(is_complete).alias("complete"),
        )
        self._days.update(batch_id, counts_df)

    def read(self) -> DataFrame:
        return self._days.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each network's daily counts of total, on-time and complete deliveries."""
    return replay_deliveries(
        FeedHealth(spark, new_scratch_path(spark, "feed-health")), data_dir
    )


STREAM_FEED_HEALTH_SQL = f"""
SELECT net, delivered_at::DATE AS day, count(*) AS deliveries,
       count(*) FILTER (delivered_at <= time + INTERVAL 1 HOUR) AS prompt,
       count(id) FILTER (time IS NOT NULL AND sig IS NOT NULL AND {sql.VALID_COORDINATES}) AS complete
FROM {sql.DELIVERIES} GROUP BY ALL"""
