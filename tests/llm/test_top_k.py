import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_table, to_sorted_tuples
from tremorline.llm.pivots import PivotTable, pivot_distances, select_farthest_pivots
from tremorline.llm.top_k import (
    NEAREST_VECTORS_SQL,
    build_index,
    nearest_vectors,
    quantize,
    top_inner_products,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_nearest_vectors_matches_brute_force_sql(spark, corpus):
    assert_same_table(
        nearest_vectors(spark, corpus).toArrow(),
        run_corpus_sql(NEAREST_VECTORS_SQL, corpus),
    )


@pytest.mark.parametrize("largest", [2, 3000, 10**9])
def test_multi_block_search_matches_brute_force_with_ties_and_large_scores(
    spark, largest
):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (600, 3))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    matches_df = top_inner_products(
        vectors_df.filter("vec_id < 200"), vectors_df, k=3, block_rows=150
    )
    scores = (vectors @ vectors.T).tolist()
    assert to_sorted_tuples(matches_df) == [
        (query_id, rank, match_id, scores[query_id][match_id])
        for query_id in range(200)
        for rank, match_id in enumerate(
            sorted({*range(600)} - {query_id}, key=lambda i: (-scores[query_id][i], i))[
                :3
            ],
            1,
        )
    ]


def test_pivot_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (40, 64)).repeat(100, axis=0) + rng.integers(
        -5, 5, (4000, 64)
    )
    distances = pivot_distances(vectors, select_farthest_pivots(vectors[::4], 32))
    table = PivotTable(vectors, distances)
    candidate_mask = np.ones(4000, bool)
    results = [
        (query, *table.search(query, query_dists, 5, candidate_mask))
        for query, query_dists in zip(vectors[::97], distances[::97])
    ]
    for query, indices, *_ in results:
        assert (
            indices.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
        )
    assert np.mean([num_scored for *_, num_scored in results]) < 0.15 * len(vectors)


def test_index_is_reusable_and_prunes_distant_cells(spark, many_slices):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (24, 32)).repeat(50, axis=0) + rng.integers(
        -5, 5, (1200, 32)
    )
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, pivot_count=24, block_rows=40)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    assert (
        np.mean([len(row.cells) for row in index.visits(queries_df, 4).collect()]) < 2
    )
    for k in (4, 60):
        assert to_sorted_tuples(
            index.search(queries_df, k), "query_id", "rank", "match_id"
        ) == [
            (query_id, rank, match_id)
            for query_id in range(0, 1200, 7)
            for ranked_ids in [
                np.argsort(-(vectors @ vectors[query_id]), kind="stable")
            ]
            for rank, match_id in enumerate(ranked_ids[ranked_ids != query_id][:k], 1)
        ]


def test_query_can_have_more_dimensions_than_candidates(spark):
    candidates_df = spark.createDataFrame(
        [(1, [2]), (2, [-3]), (3, [])], VECTORS_SCHEMA
    )
    matches_df = top_inner_products(
        spark.createDataFrame([(9, [-1, 50, 7])], VECTORS_SCHEMA), candidates_df, k=2
    )
    assert to_sorted_tuples(matches_df) == [(9, 1, 2, 3), (9, 2, 3, 0)]


def test_handles_null_short_empty_and_duplicate_vectors(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (None, [9, 9]),
        (4, None),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    matches_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 4)"), vectors_df, k=5
    )
    assert to_sorted_tuples(matches_df) == sorted(
        [(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 3, 0)] * 2
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=5).isEmpty()


def test_skips_only_pairs_whose_inner_product_would_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(1, [3]), (2, [2**40]), (3, [2**41])], VECTORS_SCHEMA
    )
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, k=1), "match_id"
    ) == [(1,), (1,), (3,)]


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[-0.001, 0.5, 0.999], [1e30], [float("nan")], [None, 1.0]]
    vectors_df = spark.createDataFrame(list(enumerate(vectors)), ["id", "x"])
    assert sorted(vectors_df.select("id", quantize("x")).collect()) == [
        (0, [-1, 128, 255]),
        (1, None),
        (2, None),
        (3, None),
    ]
