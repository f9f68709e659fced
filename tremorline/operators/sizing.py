"""Size checks for choosing an execution strategy. They affect performance only, never results."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tremorline.scratch import materialize

# Assumes narrow rows of a few keys or numbers, totalling tens of megabytes at most.
MAX_BROADCAST_ROWS = 500_000
# A Bloom filter of this many 64-bit words is about 80 MB to broadcast, and is effective for up to 16 keys per word.
MAX_BLOOM_FILTER_WORDS = 2_000_000
# Sampling this many rows of a key estimates its row count to within about 10%.
_HOT_KEY_SAMPLE_ROWS = 100


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small, and leave it to a shuffle join otherwise."""
    return broadcast(df) if df.count() <= max_rows else df


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, max_words: int = MAX_BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows that match a row of ``keys`` on its columns, plus possible false positives.

    A batch's keys are broadcast as a Bloom filter to prefilter a much larger table, so the table is scanned but little
    of it is shuffled. The table is returned unfiltered if it is small or the filter would not be selective.
    """
    row_count = df.count()
    if row_count <= max_words / 4 or (key_count := keys.count()) > min(
        row_count / 4, 16 * max_words
    ):
        return df
    # Only non-zero words are broadcast, so a small key set can afford one word per key.
    word_count = 1 << 40 if key_count <= max_words else max_words
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("bigint")
    word_index = pmod(shiftright(key_hash, 24), lit(word_count))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")


def find_hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Return the keys estimated, from a sample, to have at least ``min_rows`` rows."""
    fraction = min(_HOT_KEY_SAMPLE_ROWS / min_rows, 1.0)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return materialize(counts.filter(col("count") >= fraction * min_rows).select(key))
