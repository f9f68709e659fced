"""Event sequences: connected components of events that are neighbours in space and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tremorline.operators.graphs import with_components
from tremorline.operators.proximity import (
    POINT_COLUMNS,
    JoinCondition,
    SkewConfig,
    SearchRange,
    near_pairs,
)
from tremorline.scratch import materialize
from tremorline.seismicity.catalogue import build_catalogue, precedence_key
from tremorline.sources.dataset import read_silver

LINK_RANGE = SearchRange(km=20, before=timedelta(hours=24), after=timedelta(hours=24))
MIN_MAG = 2.5
# Approximate number of events sampled per clique cell for the initial edge search. Affects performance only.
_REPRESENTATIVE_COUNT = 4
_SKEW_CONFIG = SkewConfig(space_parts=4, time_parts=2)


def _find_cross_group_edges(
    probes: DataFrame,
    targets: DataFrame,
    search_range: SearchRange,
    crowding: SkewConfig,
) -> DataFrame:
    """Return edges from each probe's group to higher-numbered groups that have a target within range."""
    group = col("group")
    higher_group_condition = JoinCondition(
        ranged=["group"],
        possible=lambda low, high: high("group") > group,
        certain=lambda low, high: low("group") == high("group"),
    )
    pairs = near_pairs(
        probes.select(group, *POINT_COLUMNS),
        targets.select(group, *POINT_COLUMNS),
        search_range,
        higher_group_condition,
        crowding,
    )
    return pairs.select(group.alias("a"), col("near_group").alias("b"))


def _build_initial_groups(
    events: DataFrame, search_range: SearchRange, crowding: SkewConfig
) -> DataFrame:
    """Assign an initial ``group``, shared only by connected events, and flag representatives with ``is_scout``."""
    events = events.withColumns(
        {"clique": search_range.clique(), "lot": xxhash64("id")}
    )
    cliques = events.groupBy("clique").agg(
        count("*").alias("size"), F.min("lot").alias("lowest_lot")
    )
    cliques = materialize(cliques.withColumn("group", monotonically_increasing_id()))
    is_representative = (
        (pmod("lot", "size") < _REPRESENTATIVE_COUNT)
        | (col("lot") == col("lowest_lot"))
    ).alias("is_scout")
    grouped = materialize(
        events.join(cliques, "clique").select(
            "id", "mag", *POINT_COLUMNS, "group", is_representative
        )
    )
    representatives = grouped.filter("is_scout")
    return materialize(
        with_components(
            grouped,
            "group",
            _find_cross_group_edges(
                representatives, representatives, search_range, crowding
            ),
        )
    )


def find_sequences(
    events: DataFrame,
    search_range: SearchRange = LINK_RANGE,
    crowding: SkewConfig = _SKEW_CONFIG,
) -> DataFrame:
    """Label each event with its sequence's smallest id and size, and whether it is the main shock.

    Pairs within a swarm are never enumerated. Events in the same clique cell are connected by construction, and a
    few representatives per cell find nearly all edges between cells. Every event then searches for neighbours in
    groups larger than its own, which makes the result exact at no extra cost for the members of a swarm.
    """
    initial_groups = _build_initial_groups(events, search_range, crowding)
    # Edges between groups that contain only representatives were already found in the initial search.
    unsampled_counts = (
        initial_groups.filter(~col("is_scout"))
        .groupBy("group")
        .count()
        .orderBy("count", "group")
    )
    size_ranks = materialize(
        unsampled_counts.select("group", monotonically_increasing_id().alias("number"))
    )
    grouped = initial_groups.join(size_ranks, "group", "left").withColumn(
        "group", ifnull("number", -1 - col("group"))
    )
    grouped = with_components(
        grouped,
        "group",
        _find_cross_group_edges(
            grouped, grouped.dropna(subset="number"), search_range, crowding
        ),
    )

    sequences = grouped.groupBy("group").agg(
        F.min("id").alias("sequence_id"),
        count("*").alias("sequence_size"),
        F.min(precedence_key()).alias("main"),
    )
    is_main = (col("id") == col("main.id")).alias("is_main")
    return grouped.join(materialize(sequences), "group").select(
        "id", "sequence_id", "sequence_size", is_main
    )


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored events of magnitude 2.5 or more into sequences, linking those within 20 km and 24 hours."""
    return find_sequences(build_catalogue(read_silver(spark, data_dir), MIN_MAG))
