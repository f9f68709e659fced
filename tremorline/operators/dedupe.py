"""Deduplication and top-N selection per key. Rows are reduced map-side first, so skewed keys are safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

# Keep the latest update; the remaining columns are deterministic tie-breakers.
REVISION_ORDER = (
    "updated",
    "longitude",
    "latitude",
    "elevation",
    "title",
    "place_description",
    "sig",
    "mag",
    "magType",
    "time",
)


def keep_max_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum tuple of the ``order`` columns for each key (nulls lowest, NaN highest).

    ``extra_aggs`` are additional aliased aggregates computed over all rows for the key.
    """
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(struct(*order)).alias("greatest"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "greatest.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def dedupe_events(
    rows: DataFrame, order: Sequence[str] = REVISION_ORDER, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate events by id, keeping the latest revision and dropping null ids."""
    return keep_max_per_key(
        rows.filter(col("id").isNotNull()), ["id"], order, *extra_aggs
    )


def keep_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in the column named by ``rank``."""
    ranked_df = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key with all its columns. Supports mixed ascending and descending sort orders."""
    return keep_top_n_per_key(rows, keys, order, 1, rank="_rank").drop("_rank")
