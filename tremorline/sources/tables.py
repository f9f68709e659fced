"""Path-based and catalog tables. Each table has a single writer at a time, and writes never delete files."""

import dataclasses
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from tremorline.functions.instants import month_label
from tremorline.operators.sizing import apply_bloom_filter
from tremorline.scratch import materialize
from tremorline.sources.folders import (
    glob_exists,
    list_committed_writes,
    qualified_path,
    create_empty_df,
    empty_table_sql,
    append_files,
    write_numbered,
)

Reduction = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def _with_month(df: DataFrame) -> DataFrame:
    return (
        df
        if "event_month" in df.columns
        else df.withColumn("event_month", month_label(col("time")))
    )


def _rebalance_by_month(df: DataFrame, copied: DataFrame | None = None) -> DataFrame:
    """Rebalance by month, so that a small month produces one file and a large one is split across tasks.

    Rows are sorted by time within each file to enable data skipping for time range filters.
    """
    sort_columns = ["event_month", "time"] if "time" in df.columns else ["event_month"]
    rebalanced_df = _with_month(df).hint("rebalance", "event_month")
    return (
        rebalanced_df if copied is None else rebalanced_df.unionByName(copied)
    ).sortWithinPartitions(*sort_columns)


class AppendOnlyTable(ABC):
    """Table interface for insert-only loads. The table is created on the first write."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""

    def unseen(
        self,
        df: DataFrame,
        key: str = "id",
        choose: Reduction = lambda df: df,
        mostly_known: bool = False,
    ) -> DataFrame:
        """Return the rows whose key is not in the table, deduplicated per key by ``choose``.

        Set ``mostly_known`` when most keys already exist: keys are compared first, so only new rows are shuffled in full.
        """
        if not self.exists():
            return choose(df)
        if mostly_known:
            new_keys_df = materialize(df.select(key).subtract(self.read().select(key)))
            return choose(df.join(new_keys_df, key, "left_semi"))
        return choose(df).join(
            apply_bloom_filter(self.read().select(key), df.select(key)).distinct(),
            key,
            "left_anti",
        )

    def insert_new(self, df: DataFrame, key: str = "id") -> None:
        """Insert the rows whose key is not in the table. Existing rows are never updated, so reruns are idempotent."""
        self.append(self.unseen(df, key))


@dataclasses.dataclass(frozen=True)
class CatalogTable(AppendOnlyTable):
    """An event table registered in the catalog, accessible by name from any session.

    Appends conform to the existing table's schema: extra input columns are dropped and missing ones are set to null.
    If the table does not exist, it is created at ``location``, partitioned by ``event_month``.
    """

    spark: SparkSession
    name: str
    schema: str
    location: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        # The session caches the table's file listing, and another session may have added files.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            empty_df = _with_month(create_empty_df(self.spark, self.schema))
            path = qualified_path(self.spark, self.location)
            empty_df.write.saveAsTable(
                self.name, "parquet", partitionBy="event_month", path=path
            )
        target_columns = self.spark.table(self.name).columns
        df = _rebalance_by_month(df) if "event_month" in target_columns else df
        input_columns = {name.lower() for name in df.columns}
        df.select(
            *(
                name if name.lower() in input_columns else lit(None)
                for name in target_columns
            )
        ).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


@dataclasses.dataclass(frozen=True)
class Table(AppendOnlyTable):
    """A path-based table that supports appends and full overwrites.

    ``by_month`` partitions the table by ``event_month``, which is derived from ``time`` if the column is missing.

    ``inherited`` holds the table's initial rows, which are read in place. This lets a job take over
    an existing table, or be tested against one, without copying or modifying it.
    """

    spark: SparkSession
    root: str
    schema: str
    by_month: bool = False
    file_format: str = "parquet"
    inherited: DataFrame | None = None

    @property
    def folder(self) -> str:
        """The current data directory: the latest committed snapshot, or the initial directory if there is none."""
        snapshots = list_committed_writes(self.spark, self.root)
        return snapshots[-1][1] if snapshots else f"{self.root}/initial"

    def exists(self) -> bool:
        """Return whether the table has been written to or has inherited rows."""
        return self.inherited is not None or glob_exists(self.spark, self.folder)

    def widened(self, columns: str) -> "Table":
        """Return this table with additional columns, which are null in rows written without them."""
        return dataclasses.replace(self, schema=f"{self.schema}, {columns}")

    def written_rows(self) -> DataFrame:
        """Return the current rows, excluding inherited ones."""
        schema = f"{self.schema}, event_month string" if self.by_month else self.schema
        if not self._has_files():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).format(self.file_format).load(self.folder)

    def read(self) -> DataFrame:
        if self.inherited is None or list_committed_writes(self.spark, self.root):
            return self.written_rows()
        inherited_df = _with_month(self.inherited) if self.by_month else self.inherited
        return self.written_rows().unionByName(inherited_df, allowMissingColumns=True)

    def append(self, df: DataFrame) -> None:
        append_files(self._writer(df), self.folder)

    def replace(self, df: DataFrame, copied: DataFrame | None = None) -> None:
        """Overwrite the table with ``df``. It may derive from the old rows, which stay current until the commit.

        ``copied`` holds full months carried over from this table. They skip the shuffle if already partitioned by month.
        """
        version = (
            max(
                (
                    version
                    for version, _ in list_committed_writes(self.spark, self.root)
                ),
                default=0,
            )
            + 1
        )
        is_month_partitioned = self.by_month and (self.inherited is None or version > 1)
        if copied is not None and not is_month_partitioned:
            df = df.unionByName(copied.select(*df.columns))
            copied = None
        write_numbered(self._writer(df, copied), self.root, version, "whole")

    def set_aside(self, df: DataFrame) -> None:
        """Quarantine invalid rows and log a warning. Rows that are already quarantined are not appended again."""
        if not df.isEmpty():
            new_df = (
                df.exceptAll(self.read().select(*df.columns)) if self.exists() else df
            )
            self.append(new_df.hint("rebalance"))
            _log.warning("Unusable input was set aside in %s", self.root)

    def offer_view(self, name: str, columns: Sequence[str], temporary: bool) -> None:
        """Create a SQL view over the written rows. If data files exist, the view re-lists them on every query.

        Unless ``temporary`` is set, the view is registered in the catalog and is visible to other sessions.
        """
        escaped_path = qualified_path(self.spark, self.folder).replace("`", "``")
        source = (
            f"{self.file_format}.`{escaped_path}`"
            if self._has_files()
            else f"({empty_table_sql(self.schema)})"
        )
        view_type = "TEMPORARY VIEW" if temporary else "VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {name} AS SELECT {', '.join(columns)} FROM {source}"
        )

    def _has_files(self) -> bool:
        return glob_exists(
            self.spark, f"{self.folder}/event_month=*" if self.by_month else self.folder
        )

    def _writer(
        self, df: DataFrame, copied: DataFrame | None = None
    ) -> DataFrameWriter:
        if not self.by_month:
            return df.write.format(self.file_format)
        return (
            _rebalance_by_month(df, copied)
            .write.format(self.file_format)
            .partitionBy("event_month")
        )


@dataclasses.dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with idempotent updates keyed by batch ID.

    Each batch writes only its changes, and ``merge`` combines them into the current rows. Once there are
    ``max_parts`` directories, the next batch compacts them into a snapshot to keep reads fast. If
    ``divided_by`` is set, each directory is partitioned by that column, which enables partition pruning.
    """

    spark: SparkSession
    root: str
    schema: str
    merge: Reduction
    max_parts: int = 32
    divided_by: str | None = None

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows of all batches, or only of those with an ID less than ``before``."""
        if not (paths := self._parts(before)):
            return create_empty_df(self.spark, self.schema)
        # Spark's partition discovery supports only one root path per read.
        path_groups = [[path] for path in paths] if self.divided_by else [paths]
        return reduce(
            DataFrame.unionByName,
            (
                self.spark.read.schema(self.schema).parquet(*group)
                for group in path_groups
            ),
        )

    def changes_near(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the changes before a batch, Bloom-filtered by ``keys``. Any key that passes keeps all its changes."""
        changes_df = self.changes(before)
        return (
            apply_bloom_filter(changes_df, keys) if self._parts(before) else changes_df
        )

    def read(self) -> DataFrame:
        """Return the current rows, with all changes merged."""
        return self.merge(self.changes())

    def update(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch's changes. Batches must arrive in order, and only the latest one may be retried."""
        df, write_type = changes_df, "changes"
        if len(self._parts(batch_id)) >= self.max_parts:
            df = self.merge(self.changes(batch_id).unionByName(changes_df))
            write_type = "whole"
        writer = df.write
        if self.divided_by:
            writer = df.hint("rebalance", self.divided_by).write.partitionBy(
                self.divided_by
            )
        write_numbered(writer.format("parquet"), self.root, batch_id, write_type)

    def _parts(self, before: int | None) -> list[str]:
        paths: list[str] = []
        for batch_id, path in dict(
            list_committed_writes(self.spark, self.root)
        ).items():
            if before is None or batch_id < before:
                paths = [path] if path.endswith("whole") else [*paths, path]
        return paths
