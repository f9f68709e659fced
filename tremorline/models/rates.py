"""Forecast monthly event counts per grid cell."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    year,
)

from tremorline.functions.geometry import grid_cell, has_valid_coordinates
from tremorline.settings import TRAINING_END
from tremorline.sources.dataset import read_silver

# Monthly counts more than this many Poisson standard deviations above the cell's upper quartile are capped as bursts.
_BURST_DEVIATIONS = 3


def _mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / array_size(values)


def _winsorized_rate(monthly_counts: Column) -> Column:
    """Estimate the Poisson rate with bursts capped, since past aftershock sequences are not expected to recur."""
    upper_quartile = get(
        sort_array(monthly_counts), floor(array_size(monthly_counts) * 0.75).cast("int")
    )
    cap = upper_quartile + _BURST_DEVIATIONS * sqrt(upper_quartile + 1)
    return _mean(transform(monthly_counts, lambda count: least(count, cap)))


def forecast_rates(
    events_df: DataFrame, first_month: date, training_months: int = 30, horizon: int = 6
) -> DataFrame:
    """Return forecast, baseline (historical mean) and actual monthly counts per 10-degree cell from ``first_month``."""
    month_offset = (
        (year("time") - first_month.year) * 12 + F.month("time") - first_month.month
    )
    filtered_df = events_df.filter(
        has_valid_coordinates() & month_offset.between(-training_months, horizon - 1)
    )
    counts_df = filtered_df.groupBy(
        *grid_cell(10), month_offset.alias("offset")
    ).count()
    cells_df = counts_df.groupBy("cell_lat", "cell_lon").agg(
        map_from_entries(collect_list(struct("offset", "count"))).alias("counts")
    )

    def get_monthly_counts(first_offset: int, last_offset: int) -> Column:
        months = sequence(lit(first_offset), lit(last_offset))
        return transform(
            months, lambda month: coalesce(try_element_at("counts", month), lit(0))
        )

    history = get_monthly_counts(-training_months, -1)
    fitted_df = cells_df.withColumns(
        {"baseline_count": _mean(history), "forecast_count": _winsorized_rate(history)}
    )
    forecast_df = fitted_df.filter(col("baseline_count") > 0).select(
        "*",
        posexplode(get_monthly_counts(0, horizon - 1)).alias("offset", "actual_count"),
    )
    month_start = add_months(lit(first_month), "offset").alias("month_start")
    return forecast_df.select(
        "cell_lat",
        "cell_lon",
        month_start,
        "actual_count",
        "baseline_count",
        "forecast_count",
    )


def area_rate_forecast(
    spark: SparkSession, data_dir: str, first_month: date = TRAINING_END
) -> DataFrame:
    """Backtest a six-month forecast, trained on the preceding 30 months, against the silver table."""
    return forecast_rates(read_silver(spark, data_dir), first_month)
