"""Scratch storage for intermediate results, so that losing an executor only reruns its in-flight tasks."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tremorline.sources.folders import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Directories created by ``materialize`` within the innermost ``discarding_steps`` block.
_tracked_scratch_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("steps")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all cluster nodes. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremorline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _register_for_cleanup(spark: SparkSession, directory: str) -> None:
    if (scratch_dirs := _tracked_scratch_dirs.get(None)) is not None:
        scratch_dirs.append((spark, directory))
    else:
        fs, path = resolve_hadoop_path(spark, directory)
        fs.deleteOnExit(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, so later joins are planned from the actual size rather than an estimate. It also
    enables Spark's skew join optimization, which does not apply when one side comes directly from an aggregation.
    The directory is deleted when the enclosing ``discarding_steps`` block exits, or otherwise on application exit.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression=compression)
    _register_for_cleanup(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this block."""
    scratch_dirs: list[tuple[SparkSession, str]] = []
    token = _tracked_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _tracked_scratch_dirs.reset(token)
        for spark, directory in scratch_dirs:
            fs, path = resolve_hadoop_path(spark, directory)
            fs.delete(path, True)


def run_with_scratch_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Run ``build_df``, which must end in ``materialize``, and delete all its scratch directories except the last."""
    with discarding_steps():
        result = build_df()
        last_entry = _tracked_scratch_dirs.get().pop()
    _register_for_cleanup(*last_entry)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
