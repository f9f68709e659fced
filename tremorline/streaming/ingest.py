"""Incremental ingestion of landed files into the silver and gold tables.

The landing area is listed on the executors. New or modified files are recorded in manifests in an inbox directory,
which is the job's streaming source. As a result, files are loaded regardless of their age, name or size.
"""

import math
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tremorline.operators.dedupe import REVISION_ORDER, keep_first
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.ordering import Ordering, count_before
from tremorline.plans.gold import add_to_gold
from tremorline.plans.lake import Lake
from tremorline.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from tremorline.scratch import cached, materialize
from tremorline.session import run_concurrently
from tremorline.sources.folders import list_committed_writes, write_numbered
from tremorline.sources.landing import (
    FILE_KEY,
    LISTING_SCHEMA,
    LandingArea,
    parse_files,
)
from tremorline.streaming.jobs import StreamJob, read_parquet_stream

# The maximum number of files per manifest.
FILES_PER_BATCH = 1_000_000
_LANDING_ORDER = ("landed_at", *FILE_KEY)


def _iter_file_batches(files_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split a materialized file listing into batches, in order of arrival."""
    num_batches = math.ceil(files_df.count() / batch_size)
    if num_batches == 1:
        yield files_df
    elif num_batches:
        ordering = Ordering(keys=[], order=_LANDING_ORDER)
        indexed_df = materialize(
            ordering.with_running(ordering.sliced(files_df), place=count_before())
        )
        for offset in range(0, num_batches * batch_size, batch_size):
            yield indexed_df.filter(
                col("place").between(offset, offset + batch_size - 1)
            ).select(*files_df.columns)


class FileIngest(StreamJob):
    """Inserts each ID once, from its earliest file. Deduplication state is kept in the tables, so it never expires."""

    columns = (*_LANDING_ORDER, "size")

    def __init__(self, lake: Lake, landing: LandingArea, gazetteer: Gazetteer):
        super().__init__(lake.spark, f"{lake.root}/progress/ingest")
        self._lake = lake
        self._landing = landing
        self._gazetteer = gazetteer

    def load_new_files(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Write manifests for new or modified files, and process all pending manifests."""
        manifest_dir = f"{self.root}/inbox"
        files_df = self._landing.listing()
        if manifest_paths := [
            path for _, path in list_committed_writes(self.spark, manifest_dir)
        ]:
            files_df = files_df.join(
                self.spark.read.schema(LISTING_SCHEMA).parquet(*manifest_paths),
                files_df.columns,
                "left_anti",
            )
        batches = list(_iter_file_batches(materialize(files_df), files_per_batch))
        for manifest_id, batch_df in enumerate(batches, len(manifest_paths)):
            # Write each manifest as a single file so that the stream picks it up atomically.
            write_numbered(
                batch_df.coalesce(1).write.format("parquet"),
                manifest_dir,
                manifest_id,
                "files",
            )
            self.catch_up(
                read_parquet_stream(self.spark, f"{manifest_dir}/*", LISTING_SCHEMA)
            )
        if manifest_paths and not batches:
            self.catch_up(
                read_parquet_stream(self.spark, f"{manifest_dir}/*", LISTING_SCHEMA)
            )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lake, today = self._lake, datetime.now(UTC).date()
        sort_order = [*_LANDING_ORDER, *map(desc, REVISION_ORDER)]
        with cached(parse_files(self._landing.read(batch_df))) as parsed_df:
            deduplicated_df = keep_first(
                parsed_df.dropna(subset="id"), ["id"], sort_order
            ).select(*SILVER_COLUMNS)
            events_df = materialize(lake.never_withdrawn(deduplicated_df))
            run_concurrently(
                self.spark,
                lambda: lake.silver.insert_new(events_df),
                lambda: add_to_gold(
                    lake, lake.gold.unseen(events_df), self._gazetteer, today
                ),
                lambda: lake.set_file_faults_aside(parsed_df),
            )

    def read(self) -> DataFrame:
        return self._lake.gold.read().select(*GOLD_COLUMNS)


def ingest_stream(
    lake: Lake,
    landing: LandingArea,
    gazetteer: Gazetteer,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Load the files that have landed since the last call, and publish the gold table."""
    FileIngest(lake, landing, gazetteer).load_new_files(files_per_batch)
    lake.publish()
