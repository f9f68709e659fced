"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline.sources.dataset import TABLES


def to_epoch_millis(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def feature(
    event_id: str | None,
    time: datetime | None = None,
    at: tuple = (10, 20, 5),
    **properties: object,
) -> dict:
    """Build a GeoJSON feature in the feed's format. The ``updated`` property defaults to the event time."""
    timestamps = (
        {"time": to_epoch_millis(time), "updated": to_epoch_millis(time)}
        if time
        else {}
    )
    return {
        "id": event_id,
        "geometry": {"coordinates": list(at)},
        "properties": {**timestamps, **properties},
    }


def land_file(
    root: Path,
    collector_id: int | None,
    filename: str,
    content: str | list[dict],
    at: datetime | None = None,
) -> Path:
    """Write a file to the collector's partition, or to ``root`` if None. Features become an indented JSON array."""
    path = (
        root / filename
        if collector_id is None
        else root / f"collector_id={collector_id}" / filename
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=4)
    )
    if at:
        os.utime(path, ns=(to_epoch_millis(at) * 1_000_000,) * 2)
    return path


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet dataset with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    def value_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_key, row))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _normalize_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    if "feature" in columns:
        values = (json.loads(text, parse_int=float) for text in columns["feature"])
        columns["feature"] = [json.dumps(value, sort_keys=True) for value in values]
    return sorted(zip(*columns.values()), key=_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. ``feature`` is compared as JSON."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
