"""Tests for helpers shared across operators: batch chunking, sampling and intermediate tables."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, when

from tremorline.llm import steps
from tremorline.llm.arrays import Words, chunk_by_bytes, rebatch_by_group
from tremorline.llm.corpus import label_counts, sample_texts
from tremorline.llm.exact_dedup import exact_duplicates
from tremorline.llm.mixing import mixing_rates
from tremorline.llm.simhash import near_duplicates
from tremorline.scratch import materialize


@given(st.lists(st.text("aé😀 \t\n\x1c\x00", max_size=12)), st.integers(1, 30))
def test_chunking_preserves_all_words(texts, max_bytes):
    actual = []
    for chunk in chunk_by_bytes(pa.array(texts, pa.string()), max_bytes):
        assert sum(len(text.encode()) for text in chunk.to_pylist()[:-1]) <= max_bytes
        words = Words.of(chunk)
        vocabulary, codes = words.vocabulary()
        actual += pa.ListArray.from_arrays(
            words.offsets, vocabulary.take(codes)
        ).to_pylist()
    assert actual == [re.findall("[^ \t\n]+", text) for text in texts]


@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_rebatching_preserves_rows_without_splitting_groups(values, batch_size):
    batches = (
        pa.record_batch({"group": values[start : start + batch_size]})
        for start in range(0, len(values), batch_size)
    )
    rebatched = [
        batch["group"].to_pylist() for batch in rebatch_by_group(batches, "group")
    ]
    assert sum(rebatched, []) == values
    assert sum(len(set(batch_values)) for batch_values in rebatched) == len(set(values))


def test_sampling_is_bounded_deterministic_and_keeps_rare_labels(spark):
    label = when(col("id") < 5, "rare").otherwise("common").alias("label")
    df = spark.range(9000).select(
        label, least("id", lit(6000)).cast("string").alias("text")
    )
    counts = label_counts(df, max_labels=2)
    first_sample, second_sample = (
        sorted(sample_texts(df.repartition(num_partitions), counts, 600).collect())
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(set(first_sample)) == len(first_sample)
    assert (
        sum(row.label == "rare" for row in first_sample) == 5
        and 300 < len(first_sample) <= 605
    )
    with pytest.raises(ValueError, match="at most 1"):
        label_counts(df, max_labels=1)


def test_duplicates_do_not_displace_distinct_texts_in_sample(spark):
    label = when(col("id") % 2 == 0, "some").otherwise("one").alias("label")
    text = (
        when(col("id") % 1000 == 0, col("id"))
        .otherwise(-1)
        .cast("string")
        .alias("text")
    )
    df = spark.range(200_000).select(label, text)
    sample = sample_texts(df, label_counts(df, max_labels=2), 100).collect()
    assert [row.text for row in sample if row.label == "one"] == ["-1"]
    assert 50 <= sum(row.label == "some" for row in sample) <= 100


def test_operator_cleans_up_intermediate_tables(spark, odd_corpus):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("step-*"))
    near_duplicates(spark, odd_corpus)
    assert len(set(checkpoint_dir.glob("step-*")) ^ paths_before) == 1


@pytest.mark.parametrize("query", [exact_duplicates, mixing_rates])
def test_native_operator_plans_have_no_python_stages(
    spark, odd_corpus, monkeypatch, capsys, query
):
    def explain_and_materialize(df, compression):
        df.explain()
        return materialize(df, compression)

    monkeypatch.setattr(steps, "materialize", explain_and_materialize)
    query(spark, odd_corpus).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian", plans
    )
