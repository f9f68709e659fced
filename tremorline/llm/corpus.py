"""Text corpus schemas, readers and helpers shared by all operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tremorline.llm.steps import settle

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
# Sample in partitions of this size, so that no single task processes the entire sample.
_TEXTS_PER_PARTITION = 250


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's documents, which have at least the columns in ``DOCUMENTS_SCHEMA``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's embeddings, which have at least the columns in ``EMBEDDINGS_SCHEMA``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_bytes(text_col: str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def sanitize_text(text_col: str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes the replacement character."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def text_digest(text_col: str) -> Column:
    """Return the 32-byte SHA-256 digest used as the join key between a text and its results."""
    return unhex(sha2(text_bytes(text_col), 256))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids and is stable across retries."""
    return struct(col(id_col).alias("id"), text_digest(text_col).alias("digest"))


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add the named fields of a struct as columns. The struct is computed once."""
    temp_col = unused_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table that is unique on ``key`` and add its other columns. Unmatched rows get nulls."""
    struct_col = unused_column_name(df, "found")
    key_col = unused_column_name(df, "wanted")
    fields = [name for name in lookup_df.columns if name != "key"]
    entries_df = lookup_df.select(
        col("key").alias(key_col), struct(*fields).alias(struct_col)
    )
    joined_df = df.withColumn(key_col, join_key).join(entries_df, key_col, "left")
    return joined_df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col, key_col
    )


def select_unique_documents(
    docs_df: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one document for each ``row_key`` in the ``key`` column of ``keys_df``.

    Rows with the same id and text are deduplicated by keeping the one whose other columns sort first as JSON.
    """
    keyed_df = docs_df.select(
        row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    deduplicated_df = keyed_df.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields(text_col))).alias("row")
    )
    return deduplicated_df.join(keys_df, "key", "left_semi").select("row.*")


def labelled_texts(docs_df: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """Select ``label`` and sanitized ``text`` from the rows with a non-null label."""
    labelled_df = docs_df.filter(col(label_col).isNotNull())
    return labelled_df.select(
        col(label_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )


def label_counts(labelled_df: DataFrame, max_labels: int) -> dict[str, int]:
    """Count rows per ``label``, ordered by label. Raise ``ValueError`` if there are more than ``max_labels`` labels."""
    counts = labelled_df.groupBy("label").count().orderBy("label").take(max_labels + 1)
    if len(counts) > max_labels:
        raise ValueError(f"A classifier can tell at most {max_labels} labels apart.")
    return dict(counts)


def sample_texts(
    labelled_df: DataFrame, counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Take a deterministic stratified sample of up to ``max_texts`` distinct (``label``, ``text``) rows per label.

    ``counts`` holds the row count per label and is used to downsample before the shuffle. If deduplication leaves a
    label with fewer than half of ``max_texts``, it is resampled at a higher rate.
    """
    sample_score, rates = deterministic_uniform("text"), {
        label: max_texts / count for label, count in counts.items()
    }
    while True:
        rate_by_label = create_map(
            *(lit(item) for entry in rates.items() for item in entry)
        )
        sampled_df = settle(
            labelled_df.filter(
                sample_score < rate_by_label.cast("map<string, double>")[col("label")]
            ).distinct()
        )
        sample_counts = dict(sampled_df.groupBy("label").count().collect())
        undersampled_labels = [
            label
            for label, rate in rates.items()
            if rate < 1 and sample_counts.get(label, 0) < max_texts / 2
        ]
        if not undersampled_labels:
            break
        rates |= {
            label: rates[label] * max_texts / sample_counts.get(label, 0.5)
            for label in undersampled_labels
        }

    num_buckets = math.ceil(max_texts / _TEXTS_PER_PARTITION)
    row_number = F.row_number().over(
        Window.partitionBy("label", pmod(crc32("text"), lit(num_buckets))).orderBy(
            sample_score
        )
    )
    return (
        sampled_df.withColumn("place", row_number)
        .filter(col("place") <= max_texts // num_buckets)
        .drop("place")
    )
