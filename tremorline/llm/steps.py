"""Materialize step results to shared storage, so that losing an executor only requires retrying its running tasks."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from tremorline.scratch import run_with_scratch_cleanup, materialize

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    original_value = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return materialize(df, compression)
    finally:
        conf.set(_FREE_SHUFFLES, original_value)


def one_step[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        return run_with_scratch_cleanup(lambda: settle(build(*args, **kwargs)))

    return wrapper
