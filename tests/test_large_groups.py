"""Tests for the large-data and skew code paths, triggered on small data by lowering their thresholds."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    nullifzero,
    sort_array,
    when,
    zeroifnull,
)

from tests import brute_force
from tests.support import assert_same_table, make_df, run_sql, to_sorted_tuples
from tremorline.operators import graphs, ordering, sizing
from tremorline.operators.proximity import (
    POINT_COLUMNS,
    REBALANCE_ONLY,
    SkewConfig,
    SearchRange,
    near_pairs,
    with_point,
)
from tremorline.revisions import history
from tremorline.schemas import SILVER_SCHEMA
from tremorline.sources.dataset import read_deliveries


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data does not end up in a single task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sliced_running_aggregates_match_window_functions(spark):
    key = when(col("id") < 600, "hot").when(col("id") < 700, col("id").cast("string"))
    df = spark.range(1000).select(
        "id", key.alias("key"), nullifzero(F.hash("id") % 5).alias("value")
    )
    order_spec = ordering.Ordering(["key"], ["id"])
    value = col("value")
    sliced_df = order_spec.sliced(df)
    assert sliced_df.where("key = 'hot'").select("slice").distinct().count() > 1

    actual_df = order_spec.with_running(
        sliced_df, total=ordering.sum_before(value), least=ordering.min_after(value)
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_sum = zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    following_min = F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing))
    assert to_sorted_tuples(actual_df, "id", "total", "least") == to_sorted_tuples(
        df.select("id", preceding_sum, following_min)
    )


@pytest.mark.parametrize(
    ("key_count", "most_others"), [(100, 0), (400, 300), (1601, 20_000)]
)
def test_bloom_filter_keeps_all_matches_with_bounded_false_positives(
    spark, key_count, most_others
):
    retained_ids = {
        row_id
        for (row_id,) in to_sorted_tuples(
            sizing.apply_bloom_filter(
                spark.range(20_000), spark.range(key_count), max_words=100
            )
        )
    }
    assert retained_ids >= set(range(key_count))
    assert len(retained_ids) <= key_count + most_others


def test_revision_history_handles_hot_keys(spark, awkward):
    deliveries_df = read_deliveries(spark, awkward, "properties.status")
    assert to_sorted_tuples(sizing.find_hot_keys(deliveries_df, "id", 100)) == [
        ("hot",)
    ]
    versions_df = history.build_event_versions(deliveries_df, long_history=100)
    assert_same_table(
        versions_df.toArrow(), run_sql(history.REVISION_HISTORY_SQL, awkward)
    )


@pytest.mark.parametrize("last_links", [0, 40])
def test_connected_components_of_chain_star_and_cycle(spark, last_links):
    nodes = Random(6).sample(range(1000), 203)
    chain = nodes[:100]
    star = nodes[100:200]
    cycle = nodes[200:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle * 2),
    ]
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long"), last_links
    )
    components = to_sorted_tuples(
        labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (chain, star, cycle))
    )
    assert all(component in members for component, members in components)


def test_finds_tree_roots_with_random_node_order(spark):
    rng, expected = Random(7), {}
    for node in range(300):
        parent = None if node % 130 == 0 else node - 1 if node < 200 else 150
        root, generation = (node, -1) if parent is None else expected[parent][2:]
        expected[node] = (node, parent, root, generation + 1)
    expected_rows = [
        tuple(None if n is None else f"n{n}" for n in row[:3]) + row[3:]
        for row in expected.values()
    ]
    nodes_df = spark.createDataFrame(
        [(*row[:2], rng.random()) for row in expected_rows],
        "id string, parent_id string, t double",
    )
    assert to_sorted_tuples(graphs.find_tree_roots(nodes_df, order="t")) == sorted(
        expected_rows
    )


def test_splitting_skewed_tiles_does_not_drop_or_duplicate_pairs(spark):
    rng, start = Random(8), datetime(1969, 12, 31, 20)

    def make_event(index: int) -> dict:
        location = {
            "latitude": 90 - abs(rng.gauss(0, 0.3)),
            "longitude": rng.uniform(-180, 180),
        }
        return {
            "id": f"{index:03d}",
            "time": start + timedelta(minutes=rng.randrange(600)),
            **location,
        }

    rows = [make_event(index) for index in range(300)]
    rows += [{**rows[0], "id": f"{index}"} for index in range(300, 400)]
    events_pdf = pd.DataFrame(rows)
    events_df = with_point(make_df(spark, SILVER_SCHEMA, rows)).select(
        "id", *POINT_COLUMNS
    )
    delta_minutes = (
        events_pdf["time"].to_numpy() - events_pdf["time"].to_numpy()[:, None]
    ) / np.timedelta64(1, "m")
    in_range = (
        (brute_force.distances_km(events_pdf, events_pdf) <= 20)
        & (delta_minutes >= -30)
        & (delta_minutes <= 120)
    )

    search_range = SearchRange(
        20, before=timedelta(minutes=30), after=timedelta(minutes=120)
    )
    pairs_df = near_pairs(
        events_df,
        events_df,
        search_range,
        crowding=SkewConfig(targets=5, pairs=25, last_pairs=0),
    )
    assert to_sorted_tuples(pairs_df, "id", "near_id") == [
        (f"{a:03d}", f"{b:03d}") for a, b in np.argwhere(in_range)
    ]


@pytest.mark.parametrize("crowding", [SkewConfig(), REBALANCE_ONLY])
def test_finest_tiles_separate_events_a_millimetre_or_microsecond_apart(
    spark, crowding
):
    base_row = {"latitude": 10.0, "longitude": 20.0, "time": datetime(2024, 1, 1)}
    rows = [
        base_row,
        {**base_row, "latitude": 10 + 1e-8},
        {**base_row, "time": base_row["time"] + timedelta(microseconds=1)},
    ]
    search_range = SearchRange(100, after=timedelta(days=30))
    *_, finest_level = crowding.divisions(search_range)
    cell_columns = [
        search_range.cell(axis, col(axis), finest_level[axis]).alias(axis)
        for axis in POINT_COLUMNS
    ]
    assert (
        with_point(make_df(spark, SILVER_SCHEMA, rows))
        .select(*cell_columns)
        .distinct()
        .count()
        == 3
    )
