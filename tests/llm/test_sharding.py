import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import assert_columns_preserved, read_rows
from tremorline.llm.sharding import (
    Shard,
    assign_shards,
    document_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 40_000


def count_shard_moves(spark, before: list[Shard], after: list[Shard]) -> Counter:
    """Count the keys for each (old shard, new shard) pair."""
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key("id", before).alias("old"),
            shard_for_key("id", after).alias("new"),
        )
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def test_each_document_has_one_slot_and_slots_are_contiguous(spark, corpus):
    rows = document_shards(spark, corpus).collect()
    slots_by_shard = defaultdict(list)
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in read_rows(corpus)]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in rows) == expected
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    transitions = count_shard_moves(
        spark, build_uniform_layout(8), build_uniform_layout(9)
    )
    moved = {
        (old, new): count for (old, new), count in transitions.items() if old != new
    }
    assert moved.keys() == {(old, 8) for old in range(8)}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rebalancing_follows_weights_and_moves_keys_only_towards_upweighted_subtree(
    spark,
):
    before = build_uniform_layout(8)
    transitions = count_shard_moves(
        spark, before, [Shard(0, "region-0", "rack-0", 3.0), *before[1:]]
    )
    shares = Counter()
    for (old, new), count in transitions.items():
        shares[new] += count / NUM_KEYS
        # Shard 0 shares a rack with shard 1, and a region with shards 2 and 3.
        assert old == new or new.bit_length() < old.bit_length()
    assert [shares[shard_id] for shard_id in range(8)] == pytest.approx(
        [0.3, *[0.1] * 7], abs=0.01
    )


def test_drained_shard_gets_no_keys_and_zero_total_weight_raises(spark):
    drained_layout = [Shard(0, "region-0", "rack-0", 0.0), *build_uniform_layout(4)[1:]]
    assert {
        new
        for _, new in count_shard_moves(spark, build_uniform_layout(4), drained_layout)
    } == {1, 2, 3}
    with pytest.raises(ValueError):
        shard_for_key("id", drained_layout[:1])


def test_slots_follow_key_order_across_partitions_with_skewed_keys(spark, many_slices):
    skewed_df = spark.range(0, 6000, 1, 6).select(
        when(col("id") % 3 == 0, col("id")).alias("doc_id")
    )
    rows = assign_shards(skewed_df, build_uniform_layout(1)).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(6000))
    assert [row.doc_id for row in rows] == [None] * 4000 + list(range(0, 6000, 3))


def test_write_shards_preserves_rows_and_columns(spark, cluttered, tmp_path):
    write_shards(
        cluttered.withColumn("slot", lit("old")),
        build_uniform_layout(3),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_columns_preserved(rows)
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in cluttered.collect()
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
