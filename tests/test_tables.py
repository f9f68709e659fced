"""Table writes are idempotent, and a partially failed write does not corrupt the table."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.support import make_df, to_sorted_tuples
from tremorline.operators.sizing import MAX_BLOOM_FILTER_WORDS
from tremorline.scratch import discarding_steps, materialize
from tremorline.sources.tables import BatchTable, Table

ROWS = "id string, value bigint"


def rows(spark, *pairs):
    return make_df(
        spark, ROWS, ({"id": row_id, "value": value} for row_id, value in pairs)
    )


def failing(spark):
    return (
        spark.range(1)
        .select(raise_error("stopped halfway").cast("string"), "id")
        .toDF("id", "value")
    )


def test_insert_new_creates_table_and_never_updates_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROWS)
    assert not table.exists() and table.read().isEmpty()
    table.insert_new(rows(spark, ("a", 1)))
    for _ in range(2):
        table.insert_new(rows(spark, ("a", 2), ("b", 2)))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_unseen_returns_new_rows_when_table_size_triggers_bloom_filter(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        "id bigint",
        inherited=spark.range(-MAX_BLOOM_FILTER_WORDS, 5).union(spark.range(3)),
    )
    assert to_sorted_tuples(table.unseen(spark.range(8))) == [(5,), (6,), (7,)]


def test_ignores_uncommitted_files_from_aborted_append(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROWS)
    task_output_dir = Path(
        table.folder, "_temporary", "0", "task_20240101000000_0001_m_000000"
    )
    task_output_dir.mkdir(parents=True)
    pq.write_table(
        rows(spark, ("a", 1)).toArrow(), task_output_dir / "part-00000.parquet"
    )
    table.insert_new(rows(spark, ("a", 1)))
    assert to_sorted_tuples(table.read()) == [("a", 1)]


def test_replace_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROWS, inherited=rows(spark, ("old", 1)))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(table.read().union(failing(spark)))
    assert to_sorted_tuples(table.read()) == [("old", 1)]
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert to_sorted_tuples(table.read()) == [("old", 2)]


def test_quarantine_preserves_duplicates_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROWS)
    for _ in range(2):
        table.set_aside(rows(spark, (None, 1), (None, 1)))
    assert to_sorted_tuples(table.read()) == [(None, 1), (None, 1)]


def test_partitions_by_month_with_null_times_in_unknown_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), "time timestamp_ntz", by_month=True)
    table.append(make_df(spark, table.schema, [{"time": datetime(2024, 1, 1)}, {}]))
    partitions = sorted(path.name for path in Path(table.folder).glob("event_month=*"))
    assert partitions == ["event_month=2024-01", "event_month=unknown"]


@pytest.mark.parametrize("max_parts", [2, 32])
def test_retried_batches_are_applied_exactly_once(spark, tmp_path, max_parts):
    total = F.sum("value").alias("value")
    table = BatchTable(
        spark,
        str(tmp_path),
        ROWS,
        lambda changes: changes.groupBy("id").agg(total),
        max_parts,
    )
    for batch_id in range(4):
        for _ in range(2):
            table.update(batch_id, rows(spark, ("a", 10**batch_id)))
    with pytest.raises(Exception, match="stopped halfway"):
        table.update(3, failing(spark))
    assert to_sorted_tuples(table.read()) == [("a", 1111)]


def test_materialize_uses_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    def create_checkpoint() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path).parent

    outer_path = create_checkpoint()
    with discarding_steps():
        inner_path = create_checkpoint()
        assert (
            inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_path.exists()
        )
    assert outer_path.exists() and not inner_path.exists()
