from itertools import product

from pyspark.sql.functions import col, when

from tests.llm.support import (
    assert_columns_preserved,
    make_document,
    documents,
    make_documents_df,
    run_corpus_sql,
)
from tests.support import assert_same_table, to_sorted_tuples
from tremorline.llm import naming
from tremorline.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_duplicates,
    exact_groups,
)


def test_exact_duplicates_matches_reference_sql(spark, corpus):
    assert_same_table(
        exact_duplicates(spark, corpus).toArrow(),
        run_corpus_sql(EXACT_DUPLICATES_SQL, corpus),
    )


def test_keeps_one_row_with_largest_id_per_group(spark):
    rows = [
        (1, "a"),
        (5, "a"),
        (5, "a"),
        (None, "a"),
        (2, "A"),
        (3, ""),
        (4, None),
        (None, "a "),
    ]
    groups = exact_groups(documents(spark, [make_document(*row) for row in rows]))
    assert to_sorted_tuples(groups, "key.id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 5, 4, False),
        (1, 5, 4, False),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 4, False),
        (5, 5, 4, True),
    ]


def test_hash_collisions_do_not_merge_distinct_texts_with_shared_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(naming, "BUCKETS", 1)
    texts = [
        "".join(chars)
        for length in range(10)
        for chars in product("a\n", repeat=length)
    ]
    groups = exact_groups(
        make_documents_df(spark, texts + texts[::7]), block_bytes=2
    ).filter("kept")
    max_ids = {text: doc_id for doc_id, text in enumerate(texts + texts[::7])}.values()
    assert to_sorted_tuples(groups, "keep_id", "group_size") == sorted(
        (keep_id, 1 + (keep_id >= len(texts))) for keep_id in max_ids
    )


def test_invalid_utf8_is_compared_bytewise(spark):
    docs = spark.createDataFrame(
        [(1, b"\xff"), (2, b"\xfe"), (3, b"\xff")], "doc_id bigint, text binary"
    )
    assert to_sorted_tuples(
        exact_groups(docs.withColumn("text", col("text").cast("string"))), "keep_id"
    ) == [(2,), (3,), (3,)]


def test_skew_handling_does_not_change_surrogate_keys(spark, monkeypatch):
    df = spark.range(3000).withColumn(
        "value", when(col("id") % 3 == 0, -1).otherwise(col("id") % 700)
    )
    monkeypatch.setattr(naming, "BUCKETS", 64)
    keyed_rows = to_sorted_tuples(
        naming.with_surrogate_keys(df, "value"), "id", "value", "name"
    )
    monkeypatch.setattr(naming, "CROWDED_ROWS", 10_000)
    assert keyed_rows == to_sorted_tuples(
        naming.with_surrogate_keys(df, "value"), "id", "value", "name"
    )
    assert (
        len({row[1:] for row in keyed_rows})
        == len({row[2] for row in keyed_rows})
        == 701
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(cluttered):
    deduped_df = drop_exact_duplicates(cluttered)
    rows = deduped_df.collect()
    assert deduped_df.columns == cluttered.columns
    assert_columns_preserved(rows)
    assert sorted(row.text or "" for row in rows) == sorted(
        {row.text or "" for row in cluttered.collect()}
    )
    assert [row.doc_id for row in rows if not row.text] == [13]
