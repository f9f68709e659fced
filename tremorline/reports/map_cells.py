"""Grid cell aggregates for each map zoom level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    least,
    lit,
    shiftright,
    struct,
)

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.functions.severity import rollup_event_metrics, event_metrics
from tremorline.operators.refine import classify_significance
from tremorline.sources.dataset import read_silver


def build_cell_pyramid(events: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Aggregate metrics per grid cell and class for zoom 0 to ``max_zoom``. Cell size is 180 / 2^zoom degrees.

    Events are aggregated once, at the finest zoom level, and coarser levels are rolled up from those cells.
    """
    cell_size = 180 / 2**max_zoom

    def cell_index(column: str, bound: int) -> Column:
        return least(
            floor((col(column) + bound) / cell_size),
            lit(int(2 * bound / cell_size) - 1),
        ).cast("int")

    finest_cells = (
        classify_significance(events.filter(has_valid_coordinates()))
        .groupBy(
            cell_index("longitude", 180).alias("x"),
            cell_index("latitude", 90).alias("y"),
            "sig_class",
        )
        .agg(*event_metrics())
    )
    ancestors = [
        struct(
            lit(zoom).alias("zoom"),
            shiftright("x", max_zoom - zoom).alias("cell_x"),
            shiftright("y", max_zoom - zoom).alias("cell_y"),
        )
        for zoom in range(max_zoom + 1)
    ]
    cells = finest_cells.select("*", inline(array(*ancestors)))
    return cells.groupBy("zoom", "cell_x", "cell_y", "sig_class").agg(
        *rollup_event_metrics()
    )


def map_cell_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored events into grid cells for zoom levels 0 to 10."""
    return build_cell_pyramid(read_silver(spark, data_dir))


MAP_CELL_PYRAMID_SQL = f"""
SELECT zoom::INT AS zoom,
       least(floor((longitude + 180) / (180 / pow(2, zoom))), 2 * pow(2, zoom) - 1)::INT AS cell_x,
       least(floor((latitude + 90) / (180 / pow(2, zoom))), pow(2, zoom) - 1)::INT AS cell_y,
       {sql.sig_class()} AS sig_class, {sql.EVENT_METRICS}
FROM stored_events, range(11) AS zooms(zoom) WHERE {sql.VALID_COORDINATES} GROUP BY ALL"""
