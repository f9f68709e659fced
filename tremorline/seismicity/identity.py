"""Entity resolution for event ids: aliases linked by the feed, and probable duplicates matched by time and location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    ltrim,
    nullif,
    split,
    substring_index,
    trim,
    xxhash64,
)

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.functions.instants import floor_div
from tremorline.operators.dedupe import dedupe_events
from tremorline.operators.graphs import connected_components
from tremorline.operators.proximity import (
    POINT_COLUMNS,
    JoinCondition,
    SkewConfig,
    SearchRange,
    pair_distance_km,
    near_pairs,
    with_point,
)
from tremorline.scratch import materialize
from tremorline.sources.dataset import read_deliveries, read_table

DUPLICATE_RANGE = SearchRange(km=100, after=timedelta(seconds=16), coarseness=6)
_SKEW_CONFIG = SkewConfig(space_parts=8, time_parts=4)
_DEDUPE_ORDER = ("updated", "time", "latitude", "longitude", "net")


def find_probable_duplicates(
    deliveries: DataFrame, search_range: SearchRange = DUPLICATE_RANGE
) -> DataFrame:
    """Return pairs of events from different networks that are too close in time and location to be distinct."""
    valid_deliveries = deliveries.dropna(subset=["net", "time"]).filter(
        has_valid_coordinates()
    )
    # Hash the network name: min/max bounds are much faster to compute on numbers than on strings.
    network_hash = xxhash64("net").alias("network")
    events = materialize(
        with_point(dedupe_events(valid_deliveries, _DEDUPE_ORDER)).select(
            "id", network_hash, *POINT_COLUMNS
        )
    )
    cross_network_condition = JoinCondition(
        ranged=["network"],
        possible=lambda low, high: (low("network") != col("network"))
        | (high("network") != col("network")),
        apart=[col("near_network")],
    )
    pairs = near_pairs(
        events, events, search_range, cross_network_condition, _SKEW_CONFIG
    )
    unique_pairs = pairs.filter(
        (col("t") < col("near_t")) | (col("id") < col("near_id"))
    )
    return unique_pairs.select(
        least("id", "near_id").alias("id_a"),
        greatest("id", "near_id").alias("id_b"),
        floor_div(col("near_t") - col("t"), 1000).alias("gap_ms"),
        pair_distance_km().alias("distance_km"),
    )


def resolve_aliases(features: DataFrame) -> DataFrame:
    """Return every id referenced by the features, with the smallest id and the size of its alias group."""
    ids_csv = ifnull("properties.ids", lit(""))
    first_listed_id = substring_index(ltrim(ids_csv, lit(", ")), ",", 1)
    # Link each id in a row to the first one, which connects them without generating all pairs.
    first_id = ifnull(nullif(trim("id"), lit("")), trim(first_listed_id))
    raw_edges = features.select(
        first_id.alias("a"),
        explode(array_append(split(ids_csv, ","), col("id"))).alias("b"),
    )
    edges = raw_edges.withColumn("b", trim("b")).filter(col("b") != "")

    members = connected_components(edges)
    groups = materialize(
        members.groupBy("component").agg(
            F.min("node").alias("smallest"), count("*").alias("size")
        )
    )
    grouped = members.join(groups, "component").withColumnRenamed("node", "alias")
    aliases = (
        edges.select(col("b").alias("alias")).distinct().join(grouped, "alias", "left")
    )
    return aliases.select(
        "alias",
        coalesce("smallest", "alias").alias("group_id"),
        ifnull("size", lit(1)).alias("group_size"),
    )


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of delivered ids that probably describe the same earthquake and inflate the report's counts."""
    return find_probable_duplicates(read_deliveries(spark, data_dir, "net"))


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical id to all ids that are transitively connected by the feed's ``ids`` lists."""
    return resolve_aliases(read_table(spark, data_dir, "feed_features"))


DUPLICATE_REPORTS_SQL = f"""
WITH usable AS (SELECT * FROM {sql.DELIVERIES} WHERE net IS NOT NULL AND time IS NOT NULL AND {sql.VALID_COORDINATES}),
kept AS {sql.latest("usable", ("updated", "time", "latitude", "longitude", "net"))}
SELECT a.id AS id_a, b.id AS id_b, abs(epoch_ms(a.time) - epoch_ms(b.time)) AS gap_ms, {sql.km("a", "b")} AS distance_km
FROM kept a JOIN kept b ON b.time BETWEEN a.time - INTERVAL 16 SECOND AND a.time + INTERVAL 16 SECOND
WHERE a.id < b.id AND a.net <> b.net AND distance_km <= 100"""

ALIAS_GROUPS_SQL = """
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT line, trim(name, ' ') AS name
    FROM (SELECT line, unnest([id] || string_split(coalesce(properties.ids, ''), ',')) AS name
          FROM (SELECT *, row_number() OVER () AS line FROM feed_features))
    WHERE trim(name, ' ') <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.name AS a, b.name AS b FROM mentions a JOIN mentions b USING (line)),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b)
SELECT a AS alias, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a"""
