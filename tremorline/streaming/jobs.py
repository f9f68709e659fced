"""Shared streaming job infrastructure: checkpointing, and archive replay for backfilling new jobs.

Revisions arrive weeks late and must not be dropped, so no watermark could safely evict an event's state.
Jobs therefore keep their state in tables rather than in the executors' state stores. Spark retries the last
micro-batch after a failure, so every job's writes are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tremorline.operators.filters import split_by_time
from tremorline.operators.flatten import flatten_features
from tremorline.schemas import FEED_FEATURES_SCHEMA
from tremorline.scratch import discarding_steps
from tremorline.sources.dataset import read_deliveries
from tremorline.sources.folders import list_committed_writes, write_numbered

_DELIVERY_COLUMNS = ("net", "delivered_at", "properties.status")
# Exclusive cutoff dates at which a replay stops the job and restarts it from its checkpoint.
REPLAY_CUTOFFS = (date(2024, 1, 1),)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream Parquet files regardless of age. By default, Spark ignores files over a week older than the newest."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="1000000d", **options)
        .parquet(path)
    )


def read_delivery_stream(
    spark: SparkSession, path: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream typed features from a Parquet directory and flatten them into delivery records."""
    features_df = read_parquet_stream(
        spark, path, FEED_FEATURES_SCHEMA, maxBytesPerTrigger=bytes_per_batch
    )
    return flatten_features(features_df, *_DELIVERY_COLUMNS)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one root path."""

    # The input columns that the job reads from the stream.
    columns: Sequence[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and transform the stream before it is passed to ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with discarding_steps():
                self.write_batch(batch_df, batch_id)

        writer = self.prepare(stream_df.select(*self.columns)).writeStream.foreachBatch(
            process_batch
        )
        writer = writer.outputMode("update").option(
            "checkpointLocation", f"{self.root}/progress/stream"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def replay(
        self,
        archive_df: DataFrame,
        arrival_column: str,
        cutoffs: Sequence[date] = REPLAY_CUTOFFS,
    ) -> DataFrame:
        """Replay an archive one period at a time, splitting ``arrival_column`` at ``cutoffs``, and return the result.

        A restarted replay stages only the periods that have not been staged yet.
        """
        staging_dir = f"{self.root}/inbox"
        num_staged = len(list_committed_writes(self.spark, staging_dir))
        for period_index, period_df in enumerate(
            split_by_time(archive_df, arrival_column, cutoffs)
        ):
            input_df = period_df.select(*self.columns)
            if period_index >= num_staged:
                write_numbered(
                    input_df.write.format("parquet"),
                    staging_dir,
                    period_index,
                    "period",
                )
            self.catch_up(
                read_parquet_stream(self.spark, f"{staging_dir}/*", input_df.schema)
            )
        return self.read()


def replay_deliveries(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay all deliveries in a dataset through the job and return its result."""
    return job.replay(
        read_deliveries(job.spark, data_dir, *_DELIVERY_COLUMNS), "delivered_at"
    )
