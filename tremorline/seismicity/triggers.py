"""Trigger trees: each event's parent is the latest earlier nearby event of at least the same magnitude."""

import dataclasses
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    log,
    monotonically_increasing_id,
    rint,
)

from tremorline import sql
from tremorline.functions.instants import duration_micros
from tremorline.operators.graphs import find_tree_roots
from tremorline.operators.ordering import Ordering, count_before
from tremorline.operators.proximity import (
    POINT_COLUMNS,
    JoinCondition,
    SkewConfig,
    SearchRange,
    near_pairs,
)
from tremorline.scratch import materialize
from tremorline.seismicity.catalogue import build_catalogue, located_events_sql
from tremorline.sources.dataset import read_silver
from tremorline.sources.folders import create_empty_df

TRIGGERING = SearchRange(km=50, before=timedelta(days=7))
MIN_MAG = 2.5
# Growth factor between successive lookback windows.
_WIDENING = 32


def _find_dense_tiles(
    events: DataFrame, search_range: SearchRange, density_threshold: int
) -> DataFrame:
    """Return tiles with more than ``density_threshold`` events, plus the following tiles that look back into them."""
    next_tile = search_range.tile(
        lambda axis: col(axis)
        + (duration_micros(search_range.before) if axis == "t" else 0)
    )
    tile_counts = events.groupBy(
        search_range.tile().alias("own"), next_tile.alias("following")
    ).count()
    return materialize(
        tile_counts.filter(col("count") > density_threshold).select(
            explode(array("own", "following")).alias("tile")
        )
    )


def _plan_expanding_lookbacks(
    events: DataFrame,
    targets: DataFrame,
    search_range: SearchRange,
    density_threshold: int,
) -> list[tuple[SearchRange, DataFrame]]:
    """Return lookbacks from shortest to longest, each with the events that would scan too many targets in the next."""
    lookbacks = [(search_range, events)]
    while (
        search_range.before > timedelta(seconds=1)
        and not (
            dense_tiles := _find_dense_tiles(targets, search_range, density_threshold)
        ).isEmpty()
    ):
        events, targets = (
            df.join(dense_tiles, search_range.tile() == col("tile"), "left_semi")
            for df in (events, targets)
        )
        search_range = dataclasses.replace(
            search_range, before=search_range.before / _WIDENING
        )
        lookbacks.insert(0, (search_range, events))
    return lookbacks


def _may_trigger(low: Callable[[str], Column], high: Callable[[str], Column]) -> Column:
    return (high("mag") >= col("mag")) & (low("t") < col("t"))


def _select_best_candidates(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.groupBy("id").agg(F.max("near_claim").alias("claim")))


def _select_best_candidates_per_bucket(
    candidates: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Keep the highest ``claim`` per timestamp, clique cell and half-magnitude bin. Without tied times, all remain."""
    bucket_keys = [
        dataclasses.replace(search_range, after=timedelta.resolution).clique(),
        rint(2 * col("mag")),
    ]
    return materialize(
        candidates.groupBy(*bucket_keys)
        .agg(F.max("claim").alias("claim"))
        .select("claim")
    )


def _find_better_candidates(
    events: DataFrame,
    matches: DataFrame,
    candidates: DataFrame,
    search_range: SearchRange,
    crowding: SkewConfig,
) -> DataFrame:
    """Return the best candidate ``claim`` for each event whose current match can be improved.

    Candidates with the same timestamp get separate bounding boxes per tier, each tier four times the size of the one
    ranked above it. An existing match among the top candidates prunes all but the first few tiers.
    """
    ordering = Ordering(keys=["t"], order=["parent_id"])
    ranked = ordering.with_running(ordering.sliced(candidates), ahead=count_before())
    tiered = materialize(
        ranked.select(
            "claim",
            "mag",
            *POINT_COLUMNS,
            floor(log(4.0, col("ahead") + 1)).alias("tier"),
        )
    )
    better_match_condition = JoinCondition(
        ranged=["mag", "claim"],
        possible=lambda low, high: _may_trigger(low, high)
        & (high("claim") > col("claim")),
        apart=[col("near_tier")],
    )
    probes = materialize(events.join(matches, "id", "left").fillna({"claim": -1}))
    return _select_best_candidates(
        near_pairs(probes, tiered, search_range, better_match_condition, crowding)
    )


def find_triggers(
    events: DataFrame,
    search_range: SearchRange = TRIGGERING,
    crowding: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Return ``id``, ``t`` and ``parent_id``: the latest earlier event in range with at least the same magnitude.

    In dense regions the parent is usually very recent, so only unmatched events use a longer lookback. When many
    events share a timestamp, the top candidates are tried first, and the rest only where they could improve a match.
    """
    # ``claim`` ranks candidates from worst parent to best, so choosing one needs only a max rather than a sort.
    candidates = (
        events.groupBy("mag", *POINT_COLUMNS)
        .agg(F.min("id").alias("parent_id"))
        .orderBy("t", desc("parent_id"))
    )
    candidates = materialize(
        candidates.withColumn("claim", monotonically_increasing_id())
    )
    top_ranks = _select_best_candidates_per_bucket(candidates, search_range)
    has_many_ties = candidates.count() - top_ranks.count() > crowding.targets
    top_candidates = (
        materialize(candidates.join(top_ranks, "claim", "left_semi"))
        if has_many_ties
        else candidates
    )

    events, matches = events.select("id", "mag", *POINT_COLUMNS), create_empty_df(
        events.sparkSession, "id string, claim bigint"
    )
    for lookback, probes in _plan_expanding_lookbacks(
        events, top_candidates, search_range, 2 * crowding.targets
    ):
        unmatched = probes.join(matches, "id", "left_anti")
        pairs = near_pairs(
            unmatched,
            top_candidates,
            lookback,
            JoinCondition(["mag"], _may_trigger),
            crowding,
        )
        matches = matches.union(_select_best_candidates(pairs))
    if has_many_ties:
        better_matches = _find_better_candidates(
            events,
            matches,
            candidates.join(top_ranks, "claim", "left_anti"),
            search_range,
            crowding,
        )
        matches = (
            matches.union(better_matches)
            .groupBy("id")
            .agg(F.max("claim").alias("claim"))
        )
    parents = matches.join(candidates.select("claim", "parent_id"), "claim").drop(
        "claim"
    )
    return events.select("id", "t").join(parents, "id", "left")


def trigger_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored event of magnitude 2.5 or more to the root of its trigger tree."""
    return find_tree_roots(
        find_triggers(build_catalogue(read_silver(spark, data_dir), MIN_MAG)), order="t"
    )


TRIGGER_TREES_SQL = f"""
WITH RECURSIVE located AS MATERIALIZED {located_events_sql(2.5)},
parents AS MATERIALIZED (
    SELECT a.id, first(b.id ORDER BY b.time DESC, b.id) AS parent_id FROM located a LEFT JOIN located b
        ON b.time < a.time AND b.time >= a.time - INTERVAL 7 DAY AND b.mag >= a.mag AND {sql.km("a", "b")} <= 50
    GROUP BY a.id),
descent AS (
    SELECT id, parent_id, id AS root_id, 0 AS generation FROM parents WHERE parent_id IS NULL
    UNION ALL SELECT p.id, p.parent_id, root_id, generation + 1 FROM parents p JOIN descent d ON p.parent_id = d.id)
SELECT * FROM descent"""
