"""Utilities for merging and replacing text spans, given as ``start`` (inclusive) and ``end`` (exclusive)."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent intervals of each text, identified by ``key``, into sorted ``spans``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = (
        df.select("key", "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
    )
    islands = flagged_df.withColumn("island", count_if("opens").over(window)).groupBy(
        "key", "island"
    )
    merged_df = islands.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_df.groupBy("key").agg(sort_array(collect_list("span")).alias("spans"))


def replace_spans(col: Column, spans: Column, filler: str | bytes) -> Column:
    """Replace each run of overlapping or adjacent spans in a string or binary column with ``filler``.

    ``filler`` must match the column's type, and ``spans`` must be sorted by start.
    """

    def replace_in_text(text: str | bytes, text_spans: list[dict]) -> str | bytes:
        segments, cursor = [], 0
        for span in text_spans:
            if not segments or span["start"] > cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return filler.join([*segments, text[cursor:]])

    def replace_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), span_lists.to_pylist()), texts.type
        )

    # Most texts have no spans, so keep those in the JVM rather than sending them to the Python UDF.
    has_spans = size(spans) > 0
    udf = arrow_udf(replace_batch, "string" if isinstance(filler, str) else "binary")
    return when(
        has_spans, udf(when(has_spans, col).otherwise(lit(filler)), spans)
    ).otherwise(col)
