from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    make_document,
    documents,
    prose,
    with_conflicting_columns,
)
from tremorline.llm.steps import settle


def test_each_stage_drops_expected_documents(spark, cluttered, odd_corpus):
    near_duplicate = make_document(30, prose(17, words=30_000) + " more")
    docs = cluttered.filter("doc_id IS DISTINCT FROM 18").union(
        with_conflicting_columns(documents(spark, [near_duplicate]))
    )
    ids_by_stage = {"input": Counter(row.doc_id for row in docs.collect())}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, odd_corpus))
        assert docs.columns == cluttered.columns
        assert_columns_preserved(rows := docs.collect())
        ids_by_stage[name] = Counter(row.doc_id for row in rows)

    assert ids_by_stage["input"] - ids_by_stage["language_id"] == Counter(
        [12, 13, 14, 15, None]
    )
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == Counter(
        [19, 19, None]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["simhash_near_dedup"] == Counter(
        [30]
    )
    assert ids_by_stage["source_mixing"] < ids_by_stage["simhash_near_dedup"]
    segments = corpus_pipeline.STAGES[-1][1](spark, docs, odd_corpus)
    assert (
        Counter(row.doc_id for row in segments.filter("start = 0").collect())
        == ids_by_stage["source_mixing"]
    )


def test_sample_is_packed_without_gaps_or_duplicates(spark, sample):
    segments = (
        corpus_pipeline.run(spark, sample).orderBy("sequence_id", "offset").collect()
    )
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 4096)
        position += segment.length
    doc_ids = [segment.doc_id for segment in segments if segment.start == 0]
    assert 300 < len(doc_ids) == len(set(doc_ids)) < 600


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
