"""Seismic zones: connected components of active half-degree grid cells, regardless of country borders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, zeroifnull

from tremorline import sql
from tremorline.functions.geometry import (
    half_degree_cell,
    half_degree_cell_id,
    has_valid_coordinates,
)
from tremorline.operators.graphs import with_components
from tremorline.scratch import materialize
from tremorline.sources.dataset import read_silver

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def find_zones(
    events: DataFrame, min_rows: int = 2, share_denominator: int = 20_000
) -> DataFrame:
    """Assign a zone to each active cell: one with at least ``min_rows`` rows and ``1 / share_denominator`` of the total."""
    cells = materialize(
        events.filter(has_valid_coordinates())
        .groupBy(*half_degree_cell())
        .agg(count("*").alias("row_count"))
    )
    row_count = col("row_count")
    total_rows = cells.agg(zeroifnull(F.sum(row_count))).first()[0]
    active_cells = cells.filter(
        (row_count >= min_rows) & (row_count * share_denominator >= total_rows)
    ).withColumn("zone", half_degree_cell_id())

    neighbour_id = explode(
        array(*(half_degree_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = (
        active_cells.select("zone", neighbour_id)
        .toDF("a", "b")
        .join(active_cells.select("zone").toDF("b"), "b", "left_semi")
    )
    zoned_cells = with_components(active_cells, "zone", edges)
    zones = zoned_cells.groupBy("zone").agg(
        F.min(half_degree_cell_id()).alias("zone_id"),
        count("*").alias("zone_cells"),
        F.sum(row_count).alias("zone_rows"),
    )
    return zoned_cells.join(zones, "zone").drop("zone")


def active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the active seismic zones in the stored events."""
    return find_zones(read_silver(spark, data_dir))


ACTIVE_ZONES_SQL = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT *, cell_y::BIGINT * 720 + cell_x AS cell
    FROM (SELECT (floor(2 * longitude)::INT + 360) % 720 AS cell_x,
                 least(floor(2 * latitude)::INT + 180, 359) AS cell_y, count(*) AS row_count
          FROM stored_events WHERE {sql.VALID_COORDINATES} GROUP BY ALL)
    QUALIFY row_count >= 2 AND row_count * 20000 >= sum(row_count) OVER ()),
links AS MATERIALIZED (
    SELECT a.cell AS a, b.cell AS b FROM busy a JOIN busy b
        ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 719)),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b)
SELECT own.cell_x, own.cell_y, own.row_count, min(b) AS zone_id, count(*) AS zone_cells,
       sum(other.row_count)::BIGINT AS zone_rows
FROM reached JOIN busy own ON own.cell = a JOIN busy other ON other.cell = b GROUP BY ALL"""
