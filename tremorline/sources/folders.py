"""Helpers for listing and writing directories on any Hadoop-compatible file system."""

import secrets
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves the same way on every node."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, in the form Spark's readers and catalog expect."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(path)
    return sorted(status.getPath().toString() for status in matches or [])


def list_committed_writes(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Return the sequence number and path of each directory committed by ``write_numbered`` under ``root``, in order."""
    paths = [
        marker.rsplit("/", 1)[0] for marker in glob(spark, f"{root}/[0-9]*-*/_SUCCESS")
    ]
    return [(int(path.rsplit("/", 1)[1].split("-")[0]), path) for path in paths]


def write_numbered(
    writer: DataFrameWriter, root: str, sequence_number: int, kind: str
) -> None:
    """Write to a new numbered directory suffixed with ``kind``. The write is committed once ``_SUCCESS`` exists."""
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer_with_marker.save(
        f"{root}/{sequence_number:010d}-{uuid.uuid4().hex[:12]}-{kind}"
    )


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append files to a directory.

    Appends share a staging directory by default, so a retry would also commit the files left by a killed job
    and duplicate its rows. A random attempt id gives each append its own staging directory.
    """
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    ).mode("append").save(path)


def empty_table_sql(schema: str) -> str:
    """Return a SQL query that produces an empty result with the given schema."""
    return f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, for use when a directory does not exist."""
    return spark.sql(empty_table_sql(schema))
