"""Sort-based integer surrogate keys: equal values get the same key, and distinct values never collide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, lit, pmod, xxhash64

from tremorline.llm.steps import settle

# Number of hash buckets. The hash only distributes values; within a bucket they are compared in full.
BUCKETS = 1 << 20
# Buckets with fewer rows than this are never worth separate skew handling.
CROWDED_ROWS = 500
_INITIAL_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _find_skewed_buckets(bucketed: DataFrame) -> list[int]:
    """Return enough of the largest buckets that no remaining bucket exceeds half an average shuffle partition.

    Buckets with fewer than ``CROWDED_ROWS`` rows are ignored.
    """
    conf = bucketed.sparkSession.conf
    num_partitions = int(
        conf.get(_INITIAL_TASKS, None) or conf.get("spark.sql.shuffle.partitions")
    )
    bucket_counts = (
        bucketed.groupBy("bucket").count().filter(col("count") >= CROWDED_ROWS)
    )
    return [
        row.bucket
        for row in bucket_counts.orderBy(desc("count"), "bucket").take(
            2 * num_partitions
        )
    ]


def with_surrogate_keys(df: DataFrame, *value: str) -> DataFrame:
    """Add a surrogate key column, ``name``, derived from each value's hash bucket and its rank within that bucket.

    The ``value`` columns must not contain nulls. Most rows are shuffled once and ranked in sort order. In skewed
    buckets, only distinct values are ranked and their keys are joined back, which lets Spark split the skewed
    partitions. Both paths produce the same keys.
    """
    bucketed = df.withColumn("bucket", pmod(xxhash64(*value), lit(BUCKETS)))
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy(*value)).cast("bigint")
    )
    surrogate_key = (rank - 1) * BUCKETS + col("bucket")
    skewed_buckets = _find_skewed_buckets(bucketed)
    keyed_rows = bucketed.filter(~col("bucket").isin(skewed_buckets)).withColumn(
        "name", surrogate_key
    )
    if skewed_buckets:
        skewed_rows = bucketed.filter(col("bucket").isin(skewed_buckets))
        key_lookup = settle(
            skewed_rows.select("bucket", *value)
            .distinct()
            .withColumn("name", surrogate_key)
        )
        keyed_rows = keyed_rows.unionByName(
            skewed_rows.join(key_lookup, ["bucket", *value])
        )
    return keyed_rows.drop("bucket")
