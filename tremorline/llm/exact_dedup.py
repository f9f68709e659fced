"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using only DataFrame functions.

Texts are split into fixed-size blocks, which are sorted and assigned integer surrogate keys (``name``). Adjacent
pairs of keys are then assigned new keys, level by level, until each text has a single key. That key and its level
identify the text with no risk of collision, and no sorted row is larger than a block.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from tremorline.llm.corpus import (
    select_unique_documents,
    read_documents,
    row_key,
    text_bytes,
)
from tremorline.llm.naming import with_surrogate_keys
from tremorline.llm.steps import one_step, settle

BLOCK_BYTES = 1024
_NO_PARTNER = -1


def _blocks(docs: DataFrame, key: str, text: str, block_bytes: int) -> DataFrame:
    """Split each text into one row per ``block``, with its index (``place``) and the final block's index (``last``).

    An empty text yields one empty block.
    """
    # Latin-1 maps each byte to one character, so the regex counts bytes.
    latin1_text = decode(text_bytes(text), "ISO-8859-1")
    blocks = regexp_extract_all(latin1_text, lit(rf"(?s).{{1,{block_bytes}}}|\A\z"), 0)
    split_docs = docs.select(row_key(key, text).alias("key"), blocks.alias("blocks"))
    indexed_blocks = transform(
        "blocks",
        lambda block, index: struct(index.alias("place"), block.alias("block")),
    )
    return split_docs.withColumn("last", size("blocks") - 1).select(
        "key", "last", inline(indexed_blocks)
    )


def _pair_adjacent_blocks(block_keys: DataFrame) -> DataFrame:
    """Build the next level by pairing the surrogate key at each even index with the one that follows it."""
    parent_indices = [
        shiftright(column, 1).alias(column) for column in ("last", "place")
    ]
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name")).otherwise(_NO_PARTNER))
        for parity in (0, 1)
    )
    return block_keys.groupBy("key", *parent_indices).agg(
        left.alias("left"), right.alias("right")
    )


@one_step
def text_identities(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each ``row_key`` (as ``key``) to a ``level`` and ``name`` that match if and only if the texts are equal."""
    levels = [
        settle(
            with_surrogate_keys(_blocks(docs, key, text, block_bytes), "block").drop(
                "block"
            )
        )
    ]
    max_block_index = levels[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_block_index.bit_length()):
        pairs = _pair_adjacent_blocks(levels[-1].filter(col("last") > 0))
        levels.append(
            settle(with_surrogate_keys(pairs, "left", "right").drop("left", "right"))
        )
    root_keys = (
        block_keys.filter(col("last") == 0).select(
            "key", lit(level).alias("level"), "name"
        )
        for level, block_keys in enumerate(levels)
    )
    return reduce(DataFrame.union, root_keys).distinct()


@one_step
def exact_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group exact duplicates, returning each row's ``row_key`` (as ``key``), ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared byte for byte, with null treated as empty. Each group keeps the row with the largest id, and
    null ids sort lowest. Fully duplicated rows are all counted and returned, but only one is marked ``kept``.
    Empty input produces an empty result.
    """
    keyed_rows = settle(
        docs.select(
            row_key(key, text).alias("key"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    members = settle(
        keyed_rows.join(text_identities(docs, key, text, block_bytes), "key")
    )
    canonical_row = F.max(struct("key.id", "serial")).alias("winner")
    groups = settle(
        members.groupBy("level", "name").agg(
            count("*").alias("group_size"), canonical_row
        )
    )
    is_canonical = col("serial") == col("winner.serial")
    return members.join(groups, ["level", "name"]).select(
        "key",
        col("winner.id").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the documents marked ``kept`` by ``exact_groups``, preserving all columns."""
    return select_unique_documents(
        docs, exact_groups(docs, key, text).filter("kept"), key, text
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id and size of its duplicate group."""
    return exact_groups(read_documents(spark, data_dir)).select(
        col("key.id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("key.digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
