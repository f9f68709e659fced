import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list

from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    prose,
    read_rows,
)
from tests.support import to_sorted_tuples
from tremorline.llm import simhash
from tremorline.llm.simhash import (
    block_masks,
    close_links,
    drop_near_duplicates,
    fingerprint,
    near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_duplicate_pairs(hashes: set[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_near_duplicates_matches_brute_force(spark, corpus):
    doc_hashes = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in read_rows(corpus)
    ]
    hashes = {fp for _, fp in doc_hashes}
    components = reference_components(hashes, near_duplicate_pairs(hashes))
    member_ids = {
        fp: {doc_id for doc_id, doc_fp in doc_hashes if doc_fp in components[fp]}
        - {None}
        for fp in hashes
    }
    expected = Counter(
        (doc_id, f"{fp:016x}", min(member_ids[fp], default=None))
        for doc_id, fp in doc_hashes
    )
    assert Counter(map(tuple, near_duplicates(spark, corpus).collect())) == expected


def test_fingerprint_handles_short_texts_case_and_whitespace(spark):
    texts = [
        None,
        " \x0b",
        "One",
        "a b c",
        "\ta\r\nB  c ",
        "a b c d",
        "a b c d e",
        "É a b\x1cc",
        "x " * 9,
    ]
    actual = to_sorted_tuples(
        make_documents_df(spark, texts).select("doc_id", fingerprint())
    )
    assert [fp % 2**64 for _, fp in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("part_rows", "chance_partners"), [(2000, 256), (15, 256), (2000, 0.001)]
)
def test_dense_cluster_and_chain_are_connected_with_few_edges(
    spark, many_slices, monkeypatch, part_rows, chance_partners
):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    monkeypatch.setattr(simhash, "CHANCE_PARTNERS", chance_partners)
    rng = random.Random(1)
    hashes = {
        *range(300),
        *(rng.getrandbits(24) << 30 for _ in range(200)),
        *(-1 << 4 * step for step in range(16)),
    }
    edges = to_sorted_tuples(
        close_links(
            spark.createDataFrame([(fp,) for fp in hashes], "fingerprint bigint")
        )
    )
    assert reference_components(hashes, edges) == reference_components(
        hashes, near_duplicate_pairs(hashes)
    )
    if part_rows > len(hashes):
        assert (
            len(edges)
            < len(hashes) * len(block_masks(len(hashes), 4))
            < len(near_duplicate_pairs(hashes))
        )


def test_skewed_block_is_split_without_losing_pairs(spark, many_slices, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 10)
    rng = random.Random(2)
    hashes = {rng.getrandbits(26) - (1 << 25) << 38 for _ in range(800)}
    hashes |= {
        fp ^ sum(1 << bit for bit in rng.sample(range(38, 63), 4))
        for fp in sorted(hashes)[::4]
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in hashes], "fingerprint bigint"
    )
    groups_df = (
        simhash.build_candidate_groups(fingerprints_df, 4)
        .groupBy("meeting")
        .agg(collect_list("fingerprint"))
    )
    candidate_pairs = [
        pair
        for _, members in groups_df.collect()
        for pair in combinations(sorted(members), 2)
    ]
    assert set(candidate_pairs) >= set(near_duplicate_pairs(hashes))
    # Three of the five blocks are zero in every fingerprint, so without splitting each would compare all pairs.
    assert len(candidate_pairs) < 0.5 * math.comb(len(hashes), 2)


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**9, 10**11])
)
def test_any_four_flipped_bits_leave_at_least_one_block_unchanged(
    flipped_bits, num_fingerprints
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in block_masks(num_fingerprints, 4)
    )


def test_dedup_keeps_smallest_id_per_cluster(spark):
    long_text = prose(1, words=2000)
    docs = make_documents_df(
        spark, [prose(2), long_text + " more", long_text, long_text.upper()]
    )
    assert to_sorted_tuples(drop_near_duplicates(docs), "doc_id") == [(0,), (1,)]


def test_dedup_keeps_one_full_row_for_duplicate_and_blank_texts(cluttered):
    rows = drop_near_duplicates(cluttered).collect()
    assert_columns_preserved(rows)
    assert Counter(row.doc_id for row in rows) == Counter(
        [*range(13), *range(15, 21), 20, None]
    )
