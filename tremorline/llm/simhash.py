"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints that differ in at most d bits differ in at most d of their bit blocks. Distinct fingerprints are
therefore joined on their blocks, and the candidate pairs are verified by Hamming distance. Each task emits only
enough edges to preserve its connected components, never all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tremorline.llm.arrays import (
    Words,
    lengths_to_offsets,
    chunk_by_bytes,
    rebatch_by_group,
)
from tremorline.llm.corpus import (
    select_unique_documents,
    read_documents,
    sanitize_text,
    row_key,
)
from tremorline.llm.steps import one_step, settle
from tremorline.operators.graphs import with_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
# Blocks are combined until a fingerprint has at most about this many random collisions per join key.
CHANCE_PARTNERS = 256
# Approximate rows per salt bucket. A task compares two buckets; a block that needs more is considered skewed.
PART_ROWS = 2000


def _majority_bits(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> int:
    """Hash the given slices of the buffer and return the bits set in more than half of the hashes."""
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(ends), _SHINGLES_AT_ONCE):
        chunk = slice(offset, offset + _SHINGLES_AT_ONCE)
        shingles = map(
            buffer.__getitem__, map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(ends)).view(np.int64)[0]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Iterator[int]:
    words = Words.of(pc.ascii_lower(texts))
    # Normalize to exactly one space after each word, so that every shingle is a contiguous slice.
    keep_mask = words.inside.copy()
    keep_mask[words.ends] = True
    normalized = words.data[keep_mask]
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)
    normalized[word_starts[1:] - 1] = ord(" ")
    buffer = normalized.tobytes()
    for start, end in pairwise(words.offsets.tolist()):
        shingle_size = max(1, min(shingle_words, end - start))
        yield _majority_bits(
            buffer,
            word_starts[start:end],
            word_starts[start + shingle_size : end + 1] - 1,
        )


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash from the XXH64 hashes of its word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text or one with no words hashes to zero.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fp
                for chunk in chunk_by_bytes(texts)
                for fp in _compute_fingerprints(chunk, shingle_words)
            ],
            pa.int64(),
        )

    return arrow_udf(simhash_batch, "bigint")(sanitize_text(text))


def block_masks(fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Small inputs use ``max_distance + 1`` blocks. Larger inputs use more blocks and combine several per join key,
    which requires more masks but bounds the number of random collisions per mask.
    """
    for blocks_per_key in count(1):
        num_blocks = max_distance + blocks_per_key
        if fingerprints <= CHANCE_PARTNERS * 2 ** (BITS * blocks_per_key / num_blocks):
            break
    boundaries = [1 << BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations(
            [high - low for low, high in pairwise(boundaries)], blocks_per_key
        ),
    )
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def _link_near_duplicates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find within each candidate group (``meeting``) and link each fingerprint to its component's root."""
    for batch in rebatch_by_group(batches, "meeting"):
        group_ids = batch["meeting"].to_numpy()
        hashes = batch["fingerprint"].to_numpy()
        group_ends = np.searchsorted(group_ids, group_ids, "right")
        root = np.arange(len(batch))
        left = np.arange(len(batch))
        for offset in count(1):
            left = left[left + offset < group_ends[left]]
            if not left.size:
                break
            matches = left[
                np.bitwise_count((hashes[left] ^ hashes[left + offset]).view(np.uint64))
                <= max_distance
            ]
            while (matches := matches[root[matches] != root[matches + offset]]).size:
                pair_roots = root[matches], root[matches + offset]
                np.minimum.at(root, np.maximum(*pair_roots), np.minimum(*pair_roots))
                while (root[root] != root).any():
                    root = root[root]
        yield pa.record_batch({"a": hashes, "b": hashes[root]}).filter(
            hashes != hashes[root]
        )


def _assign_blocks(df: DataFrame, masks: Column) -> DataFrame:
    """Emit each ``fingerprint`` once per mask, subdividing its ``block`` by the mask and the masked bits."""
    block_key = xxhash64("block", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return df.withColumn("mask", explode(masks)).select(
        "fingerprint", block_key.alias("block")
    )


def _build_balanced_masks(bit_freqs: Column, num_masks: int) -> Column:
    """Assign all bits round-robin to ``num_masks`` masks, most selective first, given how often each bit is set.

    Each ``mask`` comes with ``chance``, the probability that two fingerprints collide on it, assuming independent bits.
    """

    def bit_mask(freq: Column, bit: Column) -> Column:
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
        return struct((freq**2 + (1 - freq) ** 2).alias("chance"), mask.alias("mask"))

    def merge_masks(a: Column, b: Column) -> Column:
        return struct(
            (a["chance"] * b["chance"]).alias("chance"),
            a["mask"].bitwiseOR(b["mask"]).alias("mask"),
        )

    def build_mask(mask_index: Column) -> Column:
        bits = F.filter(
            sort_array(transform(bit_freqs, bit_mask)),
            lambda _, i: i % num_masks == mask_index,
        )
        return aggregate(
            bits,
            struct(lit(1), lit(0)).cast("struct<chance double, mask bigint>"),
            merge_masks,
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _find_skewed_blocks(blocked_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``block`` too large for one task, with its salt bucket count (``parts``) and ``masks`` to split it.

    ``masks`` is null unless splitting is expected to at least halve the number of candidate pairs.
    """
    sizes_df = blocked_df.groupBy("block").agg(
        ceil(F.count("*") / PART_ROWS).alias("parts")
    )
    skewed_df = settle(sizes_df.filter(col("parts") > 2))
    if skewed_df.isEmpty():
        return skewed_df.withColumn("masks", lit(None).cast("array<bigint>"))
    bit_freqs = array(
        *(avg(getbit("fingerprint", lit(bit))) for bit in range(BITS))
    ).alias("shares")
    stats_df = (
        blocked_df.join(skewed_df, "block").groupBy("block", "parts").agg(bit_freqs)
    )
    masks_df = stats_df.withColumn(
        "hands", _build_balanced_masks(col("shares"), max_distance + 1)
    )
    pair_ratio = aggregate("hands.chance", lit(0.0), lambda acc, x: acc + x)
    return settle(
        masks_df.select(
            "block", "parts", when(pair_ratio <= 0.5, col("hands.mask")).alias("masks")
        )
    )


def build_candidate_groups(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` to bounded-size groups (``meeting``) so that every near-duplicate pair shares one.

    The pigeonhole principle holds for any split of the bits, so a skewed block is split again on the bits that vary
    within it. If too few vary, it is salted into buckets instead, and each pair of buckets forms a group.
    """
    # A block that is not skewed is treated as two buckets, which form a single group.
    num_buckets = coalesce("parts", lit(2))
    salt = pmod(xxhash64("fingerprint"), num_buckets)
    other_salt = col("other")
    other_salts = explode(array_remove(sequence(lit(0), num_buckets - 1), salt))
    group_id = xxhash64(
        "block", least(salt, other_salt), greatest(salt, other_salt)
    ).alias("meeting")

    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in block_masks(distinct_df.count(), max_distance)
        )
    )
    blocked_df = _assign_blocks(distinct_df.withColumn("block", lit(0)), masks)
    dfs = []
    while True:
        skewed_df = _find_skewed_blocks(blocked_df, max_distance)
        df = blocked_df.join(skewed_df, "block", "left")
        dfs.append(
            df.filter(col("masks").isNull())
            .withColumn("other", other_salts)
            .select(group_id, "fingerprint")
        )
        if skewed_df.dropna().isEmpty():
            return reduce(DataFrame.union, dfs)
        blocked_df = settle(_assign_blocks(df, col("masks")))


@one_step
def close_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all fingerprint pairs within ``max_distance``."""
    candidates_df = build_candidate_groups(
        settle(fingerprints.select("fingerprint").distinct()), max_distance
    )
    sorted_df = candidates_df.repartition("meeting").sortWithinPartitions(
        "meeting", "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_link_near_duplicates, max_distance), "a bigint, b bigint"
    )


@one_step
def near_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``row_key`` as ``key``, its ``fingerprint``, and its group's canonical key as ``leader``.

    A group is a connected component of near-duplicate fingerprints. Its canonical row has the smallest id, with nulls
    last and ties broken by text digest. Texts without words all hash to zero, so they form one group.
    Duplicate rows are all returned, and an empty input gives an empty result.
    """
    df = settle(
        docs.select(
            row_key(key, text).alias("key"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    edges_df = close_links(df, max_distance)
    members_df = settle(
        with_components(df.withColumn("group", col("fingerprint")), "group", edges_df)
    )
    leader = F.min(struct(col("key.id").isNull(), "key"))["key"]
    return members_df.join(
        settle(members_df.groupBy("group").agg(leader.alias("leader"))), "group"
    ).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one canonical row, with all its columns, per group from ``near_groups``."""
    groups_df = near_groups(docs, key, text, shingle_words, max_distance)
    return select_unique_documents(
        docs,
        groups_df.filter(col("key") == col("leader")).select("key").distinct(),
        key,
        text,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near-duplicates."""
    return near_groups(read_documents(spark, data_dir)).select(
        col("key.id").alias("doc_id"),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )
