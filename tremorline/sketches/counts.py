"""Distinct counts, quantiles and hotspots computed from summaries whose size is independent of the input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    substring_index,
    trunc,
    xxhash64,
)

from tremorline import sql
from tremorline.functions.geometry import has_valid_coordinates
from tremorline.functions.instants import month_label
from tremorline.scratch import materialize, new_scratch_path
from tremorline.sources.dataset import read_deliveries, read_gold, read_table
from tremorline.sources.tables import Table

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is about 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


class DistinctEventSketches:
    """HyperLogLog sketches of event ids per network and delivery month, merged to cover longer periods."""

    def __init__(self, spark: SparkSession, root: str):
        self.sketches = Table(
            spark, root, "net string, month string, row_count bigint, ids binary"
        )

    def rebuild(self, features: DataFrame) -> None:
        """Overwrite the stored sketches with ones computed from ``features``."""
        month = trunc(col("delivered_at").cast("date"), "month").alias("month")
        # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
        sketch = hll_sketch_agg(xxhash64("id"), _HLL_LG_CONFIG_K).alias("ids")
        monthly = (
            features.dropna(subset="id")
            .groupBy("net", month)
            .agg(count("*").alias("row_count"), sketch)
        )
        self.sketches.replace(monthly.withColumn("month", month_label(col("month"))))

    def estimates(self) -> DataFrame:
        """Return row counts and estimated distinct ids per network for each month, each year and ``all``."""
        periods = array("month", substring_index("month", "-", 1), lit("all"))
        return (
            self.sketches.read()
            .withColumn("period", explode(periods))
            .groupBy("net", "period")
            .agg(
                F.sum("row_count").alias("row_count"),
                hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_events"),
            )
        )


def compute_approx_quantiles(
    df: DataFrame, group_col: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles for each group and measure, with a rank error of at most 1%."""
    probabilities = [percent / 100 for percent in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), probabilities, _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in measures
    ]
    per_measure = (
        df.groupBy(group_col)
        .agg(array(*summaries).alias("summaries"))
        .select(group_col, inline("summaries"))
    )
    estimates = per_measure.select(
        "*", posexplode("estimates").alias("index", "estimate")
    )
    percent = lit(list(percentiles))[col("index")].alias("percent")
    return estimates.select(group_col, "measure", percent, "value_count", "estimate")


def find_hotspots(events: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return the quarter-degree cells with at least ``1 / threshold_divisor`` of the rows with valid coordinates.

    The grid has about a million cells, so plain counts are already bounded in size and the result is exact.
    """
    by_cell = events.filter(has_valid_coordinates()).groupBy(
        floor(4 * col("latitude")).cast("int").alias("spot_lat"),
        floor(4 * col("longitude")).cast("int").alias("spot_lon"),
    )
    counts = materialize(by_cell.agg(count("*").alias("estimated_rows")))
    total = lit(counts.agg(F.sum("estimated_rows")).first()[0]).cast("bigint")
    return counts.filter(col("estimated_rows") * threshold_divisor >= total).withColumn(
        "total_rows", total
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct delivered events per network by month, by year and overall from stored monthly sketches."""
    sketches = DistinctEventSketches(spark, new_scratch_path(spark, "distinct-events"))
    sketches.rebuild(read_table(spark, data_dir, "feed_features"))
    return sketches.estimates()


def approx_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitude, depth and significance quantiles per country, used to set the map's scales."""
    return compute_approx_quantiles(
        read_gold(spark, data_dir),
        "country_code",
        ("mag", "elevation", "sig"),
        (5, 25, 50, 75, 95, 99),
    )


def approx_busiest_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that each account for at least 0.1% of the feed's rows with valid coordinates."""
    return find_hotspots(read_deliveries(spark, data_dir))


APPROX_BUSIEST_SPOTS_SQL = f"""
SELECT floor(4 * latitude)::INT AS spot_lat, floor(4 * longitude)::INT AS spot_lon, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {sql.DELIVERIES} WHERE {sql.VALID_COORDINATES} GROUP BY spot_lat, spot_lon QUALIFY estimated_rows * 1000 >= total_rows"""
