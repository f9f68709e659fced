"""Shard rows by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level of the tree, every child gets a pseudorandom draw from the row's id and the child's name, scaled by its
weight, and the lowest draw is selected (Weil et al., "CRUSH", 2006, with exponential draws). Draws are independent of
siblings, so changing weights moves rows only into or out of the subtrees whose weights changed.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    crc32,
    from_json,
    length,
    lit,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tremorline.llm.corpus import read_documents, text_bytes, deterministic_uniform
from tremorline.llm.steps import settle

_LEVELS = ("region", "rack", "shard")
_TREE_SCHEMA = "array<array<struct<name string, weight double, node int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Its expected fraction of the rows equals its fraction of the total weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only into that shard. Adding one to an existing region increases the
    region's weight, so its other shards also receive rows from other regions.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def _children_by_node(shards: Sequence[Shard]) -> list[list[dict]]:
    """Return the children of each internal node, root first. A leaf's ``node`` is its shard number."""
    weights = defaultdict(lambda: defaultdict(float))
    for shard in shards:
        path = (shard.region, shard.rack, shard.number)
        for depth in range(len(_LEVELS)):
            weights[path[:depth]][path[: depth + 1]] += shard.weight
    node_ids = {path: node_id for node_id, path in enumerate(weights)}
    return [
        [
            {
                "name": json.dumps(path),
                "weight": children[path],
                "node": node_ids.get(path, path[-1]),
            }
            for path in children
        ]
        for children in weights.values()
    ]


def shard_for_key(key: Column | str, shards: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null is a valid key; a weight of 0 drains a shard."""
    active_shards = [shard for shard in shards if shard.weight > 0]
    if not active_shards or len({shard.number for shard in shards}) < len(shards):
        raise ValueError(
            "Shards need distinct numbers, and one of them a positive weight."
        )

    def score_child(child: Column) -> Column:
        exponential = -log(deterministic_uniform(key, child["name"]))
        return struct(
            (exponential / child["weight"]).alias("draw"), child["node"].alias("node")
        )

    tree = from_json(lit(json.dumps(_children_by_node(active_shards))), _TREE_SCHEMA)
    node = lit(0)
    for _ in _LEVELS:
        node = array_min(transform(tree[node], score_child))["node"]
    return node


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by key.

    All rows are preserved, including duplicates. Null keys sort first, and ties are broken by a hash of the row.
    No task has to hold a whole shard: sorted rows are numbered within range partitions, then offset by the shard's
    row count in the preceding partitions.
    """
    sharded = df.select(
        shard_for_key(key, shards).alias("shard"),
        col(key).alias("key"),
        xxhash64(to_json(struct("*"))).alias("values"),
        # Salt with the source partition id so that a heavily duplicated row can span several range partitions.
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    sort_columns = sharded.columns[:-1]
    sorted_rows = sharded.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    row_id = monotonically_increasing_id().alias("serial")
    numbered = settle(
        sorted_rows.select("shard", spark_partition_id().alias("slice"), row_id, "row")
    )

    # At most one row per partition plus one per shard.
    partition_stats = numbered.groupBy("shard", "slice").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("size")
    offsets = partition_stats.select(
        "shard", "slice", (preceding_rows - col("first")).alias("shift")
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("serial") + col("shift"))
    )
    return (
        numbered.join(broadcast(offsets), ["shard", "slice"])
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, shards: Sequence[Shard], output_dir: str, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet to a new directory, with a ``shard=<n>`` partition for each non-empty shard."""
    assign_shards(df, shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot and shard (8 shards, 2 regions), and its shard after adding a 9th in a new region."""
    return assign_shards(
        read_documents(spark, data_dir), build_uniform_layout(8)
    ).select(
        "doc_id",
        (length(text_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", build_uniform_layout(9)).alias("grown_shard"),
    )
