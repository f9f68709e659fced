"""Landing area for files written by collectors, each containing a JSON array of features.

Files are stored in one directory per collector, ``<root>/collector_id=<n>/<name>``, or directly in the root. Collectors
that share the root avoid name collisions with a prefix, ``<n>_<name>``.
"""

import math
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline.functions.geojson import features_in_file, with_exact_numbers
from tremorline.operators.file_names import is_data_file, is_unsafe, plan_renames
from tremorline.operators.flatten import flatten_raw_features
from tremorline.schemas import LANDED_FILES_SCHEMA
from tremorline.scratch import materialize
from tremorline.settings import DATA_FILE_SUFFIX
from tremorline.sources.folders import qualified_uri
from tremorline.sources.tables import Table

FILE_KEY = ("collector_id", "file_name")
SAFE_NAMES_SCHEMA = "collector_id bigint, file_name string, new_name string"
LISTING_SCHEMA = (
    "collector_id bigint, file_name string, landed_at timestamp_ntz, size bigint"
)
# Sentinel ``collector_id`` for files stored directly in the root.
ROOT_COLLECTOR_ID = -1
_FOLDER_PREFIX = "collector_id="
_NAME_PREFIX = "(?:[0-9]+_)?"

# Target bytes per task and per in-memory batch. Each file counts as its size plus a fixed open cost.
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_READER_THREADS = 8

# Per-partition function: takes a file system scoped to the root and the input rows, and yields batches of output rows.
FileSystemTask = Callable[[fs.FileSystem, Iterator[dict]], Iterable[Iterable[dict]]]


def explode_file_features(files: DataFrame, exact: bool = False) -> DataFrame:
    """Explode ``content`` into one row per raw ``feature``. Only parseable data files produce rows.

    Decimal numbers are limited to double precision unless ``exact`` is set.
    """
    features = (
        with_exact_numbers(features_in_file, col("content"))
        if exact
        else features_in_file(col("content"))
    )
    return (
        files.where(is_data_file())
        .select("*", posexplode(features).alias("position", "feature"))
        .drop("content")
    )


def parse_files(data_files: DataFrame) -> DataFrame:
    """Parse files into flattened rows with source file metadata. A malformed file yields one row with ``readable`` false."""
    features = coalesce(
        features_in_file(col("content")), array(lit(None).cast("string"))
    )
    raw = data_files.withColumn("feature", explode(features)).withColumn(
        "readable", col("feature").isNotNull()
    )
    return flatten_raw_features(raw, *FILE_KEY, "landed_at", "readable")


def _build_relative_path(row: dict, name: str = "") -> str:
    return (
        name
        if row["collector_id"] == ROOT_COLLECTOR_ID
        else posixpath.join(f"{_FOLDER_PREFIX}{row['collector_id']}", name)
    )


def _list_folders(
    system: fs.FileSystem, _: Iterator[dict]
) -> Iterator[tuple[dict, ...]]:
    names = (
        entry.base_name
        for entry in system.get_file_info(fs.FileSelector(""))
        if not entry.is_file
    )
    collector_ids = (
        int(name.removeprefix(_FOLDER_PREFIX))
        for name in names
        if name.startswith(_FOLDER_PREFIX)
    )
    return batched(
        (
            {"collector_id": collector_id}
            for collector_id in (ROOT_COLLECTOR_ID, *collector_ids)
        ),
        10_000,
    )


def _list_files(
    only: str | None, system: fs.FileSystem, folders: Iterator[dict]
) -> Iterator[tuple[dict, ...]]:
    def iter_files(folder: dict) -> Iterator[dict]:
        lookup_by_name = only and folder["collector_id"] != ROOT_COLLECTOR_ID
        for entry in system.get_file_info(
            [_build_relative_path(folder, only)]
            if lookup_by_name
            else fs.FileSelector(_build_relative_path(folder))
        ):
            if entry.is_file and (
                not only
                or re.fullmatch(_NAME_PREFIX + re.escape(only), entry.base_name)
            ):
                landed_at = datetime(1970, 1, 1) + timedelta(
                    microseconds=entry.mtime_ns // 1000
                )
                yield {
                    **folder,
                    "file_name": entry.base_name,
                    "landed_at": landed_at,
                    "size": entry.size,
                }

    return batched((file for folder in folders for file in iter_files(folder)), 10_000)


def _read_files(
    system: fs.FileSystem, files: Iterator[dict]
) -> Iterator[Iterable[dict]]:
    """Read files in batches. A file deleted since it was listed gets null content and is treated as unreadable."""

    def read_file(file: dict) -> dict:
        try:
            with system.open_input_stream(
                _build_relative_path(file, file["file_name"]), compression=None
            ) as stream:
                return {**file, "content": stream.read().decode("utf-8", "replace")}
        except FileNotFoundError:
            return file

    with ThreadPoolExecutor(_READER_THREADS) as pool:
        batch, batch_bytes = [], 0
        for file in files:
            batch.append(file)
            if (
                batch_bytes := batch_bytes + file["size"] + _FILE_OPEN_COST_BYTES
            ) >= BATCH_BYTES:
                yield pool.map(read_file, batch)
                batch, batch_bytes = [], 0
        yield pool.map(read_file, batch)


def _copy_files(
    system: fs.FileSystem, files: Iterator[dict]
) -> Iterator[tuple[dict, ...]]:
    """Copy each file to its ``new_name`` via a temporary file, so a failed task leaves no partial data file."""

    def copy_file(file: dict) -> dict:
        source = _build_relative_path(file, file["file_name"])
        target = _build_relative_path(file, file["new_name"])
        source_info, target_info = system.get_file_info([source, target])
        if target_info.type == fs.FileType.NotFound:
            temp_path = _build_relative_path(file, f".{uuid.uuid4().hex}.copying")
            system.copy_file(source, temp_path)
            system.move(temp_path, target)
        elif target_info.size != source_info.size:
            raise FileExistsError(
                f"{target} landed while that name was being given to {source}."
            )
        return {**file, "file_name": file["new_name"]}

    return batched(map(copy_file, files), 10_000)


@dataclass(frozen=True)
class LandingArea:
    """A landing root and its per-collector directories, where data file names end in ``suffix``.

    Files are listed and read on the executors. Spark's built-in file sources would hold the full listing on the driver,
    skip empty and old files, and fail on names containing colons.
    """

    spark: SparkSession
    root: str
    suffix: str = DATA_FILE_SUFFIX

    def listing(self, only: str | None = None) -> DataFrame:
        """List all data files as ``LISTING_SCHEMA`` rows, or just those named ``only`` if given."""
        folders = self._visit(
            self.spark.range(1, numPartitions=1), _list_folders, "collector_id bigint"
        )
        return self._visit(
            self._spread(folders), partial(_list_files, only), LISTING_SCHEMA
        ).where(is_data_file(self.suffix))

    def read(self, files: DataFrame) -> DataFrame:
        """Read the ``content`` of each file in a materialized listing."""
        total_bytes = (
            files.agg(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        return self._visit(
            self._spread(files, math.ceil(total_bytes / TASK_BYTES)),
            _read_files,
            LANDED_FILES_SCHEMA,
        )

    def read_day(self, day: date) -> DataFrame:
        """Read each collector's file for the window that starts on ``day``."""
        return self.read(materialize(self.listing(f"{day}{self.suffix}")))

    def read_all(self, safe_names: Table | None = None) -> DataFrame:
        """Read every data file once, using sanitized file names if a ``safe_names`` table is given to record them."""
        return self.read(
            self.give_safe_names(safe_names)
            if safe_names
            else materialize(self.listing())
        )

    def give_safe_names(self, safe_names: Table) -> DataFrame:
        """Sanitize data file names so that any reader can open them, and return the listing with those names.

        A file with a colon in its name is copied and the original is left in place. New names are recorded in
        ``safe_names`` before copying, so reruns do not create duplicate copies.
        """
        listed_files = materialize(self.listing())
        prior_renames = safe_names.read()
        names = listed_files.select(*FILE_KEY)
        if safe_names.exists():
            names = (
                names.subtract(prior_renames.select(*FILE_KEY))
                .union(prior_renames.select("collector_id", "new_name"))
                .distinct()
            )
        safe_names.append(
            plan_renames(names, self.suffix).where("renamed").drop("renamed")
        )

        to_copy = safe_names.read().join(listed_files, list(FILE_KEY))
        to_copy = to_copy.join(
            listed_files.withColumnRenamed("file_name", "new_name"),
            ["collector_id", "new_name"],
            "left_anti",
        )
        return listed_files.where(~is_unsafe()).union(
            materialize(self._visit(self._spread(to_copy), _copy_files, LISTING_SCHEMA))
        )

    def _visit(self, df: DataFrame, task: FileSystemTask, schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        uri = qualified_uri(self.spark, self.root).replace("s3a://", "s3://", 1)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = fs.FileSystem.from_uri(uri)
            input_rows = (row for batch in batches for row in batch.to_pylist())
            for output_rows in task(
                fs.SubTreeFileSystem(base_path, filesystem), input_rows
            ):
                yield pa.RecordBatch.from_pylist(list(output_rows), schema=arrow_schema)
            # Drain the input. Otherwise Spark discards the Python worker and the next stage waits for a new one.
            deque(batches, maxlen=0)

        return df.mapInArrow(process_partition, schema)

    def _spread(self, df: DataFrame, min_partitions: int = 0) -> DataFrame:
        # Listing rows are small but trigger heavy I/O, so set the partition count explicitly rather than by data size.
        return df.repartition(
            max(min_partitions, self.spark.sparkContext.defaultParallelism), *df.columns
        )
