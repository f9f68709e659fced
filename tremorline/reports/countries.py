"""Per-country detail and trend reports. Events without coordinates are grouped under a null country code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    floor,
    lag,
    lead,
    map_from_entries,
    month,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from tremorline import sql
from tremorline.functions.instants import day_of, epoch_micros, floor_div
from tremorline.functions.severity import event_metrics, is_plausible_magnitude
from tremorline.operators.dedupe import dedupe_events, keep_top_n_per_key
from tremorline.operators.ordering import Ordering, count_before, max_before
from tremorline.sources.dataset import read_gazetteer, read_gold, read_silver


def get_strongest_events(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` events by magnitude for each country, breaking ties by id."""
    with_magnitude = events.dropna(subset="mag").select(
        "country_code", "id", "mag", "time", "place_description"
    )
    top_events = keep_top_n_per_key(
        with_magnitude, ["country_code"], [desc("mag"), "id"], top_n
    )
    return top_events.select("country_code", "position", *with_magnitude.columns[1:])


def compute_year_over_year(gold: DataFrame) -> DataFrame:
    """Compute counts, year-to-date totals and year-over-year growth per country for all months of the years covered."""
    valid_events = gold.dropna(subset=["id", "time"])
    counts = valid_events.groupBy(
        "country_code", (year("time") * 12 + month("time") - 1).alias("month")
    ).count()
    series = counts.groupBy("country_code").agg(
        map_from_entries(collect_list(struct("month", "count"))).alias("counts"),
        floor(F.min("month") / 12).alias("first_year"),
        floor(F.max("month") / 12).alias("last_year"),
    )
    global_window = Window.partitionBy()
    spine = sequence(
        F.min("first_year").over(global_window) * 12,
        F.max("last_year").over(global_window) * 12 + 11,
    )
    months = series.withColumn("span", spine).select(
        "country_code", "counts", explode("span").alias("month")
    )
    months = months.select(
        "country_code",
        floor(col("month") / 12).alias("year"),
        (col("month") % 12 + 1).alias("month_no"),
        zeroifnull(try_element_at("counts", col("month").cast("int"))).alias(
            "event_count"
        ),
    )
    metrics = months.select(
        "*",
        F.sum("event_count")
        .over(Window.partitionBy("country_code", "year").orderBy("month_no"))
        .alias("year_to_date"),
        lag("event_count")
        .over(Window.partitionBy("country_code", "month_no").orderBy("year"))
        .alias("prior_count"),
    )
    return metrics.withColumn(
        "growth", try_divide(col("event_count") - col("prior_count"), "prior_count")
    )


def compute_rolling_activity(gold: DataFrame) -> DataFrame:
    """Compute daily counts and rolling 7- and 30-day metrics per country, from its first event to its last."""
    valid_events = gold.dropna(subset=["id", "time"])
    active_days = valid_events.groupBy(
        "country_code", day_of("time").alias("active_day")
    ).agg(*event_metrics())
    next_active_day = lead("active_day").over(
        Window.partitionBy("country_code").orderBy("active_day")
    )
    date_ranges = active_days.withColumn(
        "until", coalesce(date_sub(next_active_day, 1), "active_day")
    )
    days = date_ranges.select(
        "*", explode(sequence("active_day", "until")).alias("day")
    )

    is_active = col("day") == col("active_day")
    count = when(is_active, col("event_count")).otherwise(0)
    max_mag = when(is_active, col("max_mag"))
    day_window = Window.partitionBy("country_code").orderBy("day")
    return days.select(
        "country_code",
        "day",
        count.alias("event_count"),
        F.sum(count).over(day_window.rowsBetween(-6, 0)).alias("count_7d"),
        F.sum(count).over(day_window.rowsBetween(-29, 0)).alias("count_30d"),
        F.max(max_mag).over(day_window.rowsBetween(-29, 0)).alias("max_mag_30d"),
    )


def build_event_timeline(events: DataFrame) -> DataFrame:
    """Number each country's events by time, adding the gap since the previous event and a record-magnitude flag."""
    columns = ["id", "country_code", "time", "mag"]
    ordering = Ordering(keys=["country_code"], order=["time", "id"])
    ordered = ordering.with_running(
        ordering.sliced(events.dropna(subset="time").select(*columns)),
        earlier=count_before(),
        previous_time=max_before(col("time")),
        record=max_before(col("mag")),
    )
    return ordered.select(
        *columns,
        (col("earlier") + 1).alias("position"),
        floor_div(
            epoch_micros(col("time")) - epoch_micros(col("previous_time")), 1000
        ).alias("gap_ms"),
        coalesce(col("mag") > col("record"), col("mag").isNotNull()).alias("is_record"),
    )


def compute_energy_release(events: DataFrame) -> DataFrame:
    """Compute radiated energy per country and year. Unlike magnitude, energy is additive."""
    joules = F.pow(10.0, 1.5 * col("mag") + 4.8)
    valid_events = events.dropna(subset="time").filter(is_plausible_magnitude())
    yearly = valid_events.groupBy(
        "country_code", year("time").cast("bigint").alias("year")
    ).agg(
        F.count("*").alias("event_count"),
        F.sum(joules).alias("energy_joules"),
        (F.max(joules) / F.sum(joules)).alias("strongest_share"),
    )
    cumulative_window = Window.partitionBy("country_code").orderBy("year")
    return yearly.withColumn(
        "cumulative_joules", F.sum("energy_joules").over(cumulative_window)
    )


def _read_geocoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gazetteer(spark, data_dir).with_country(
        dedupe_events(read_silver(spark, data_dir))
    )


def strongest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest stored events for each country."""
    return get_strongest_events(_read_geocoded_events(spark, data_dir))


def country_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of stored rows per country, compared with the prior year."""
    return compute_year_over_year(read_gold(spark, data_dir))


def rolling_country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling counts of stored rows per country."""
    return compute_rolling_activity(read_gold(spark, data_dir))


def country_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of stored events for each country."""
    return build_event_timeline(_read_geocoded_events(spark, data_dir))


def country_energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy released by stored events per country and year."""
    return compute_energy_release(_read_geocoded_events(spark, data_dir))


_EVENTS_SQL = sql.gold(sql.latest("stored_events"))
_DATED_SQL = (
    f"(SELECT * FROM {sql.STORED_GOLD} WHERE id IS NOT NULL AND time IS NOT NULL)"
)

STRONGEST_PER_COUNTRY_SQL = f"""
SELECT country_code, (row_number() OVER (PARTITION BY country_code ORDER BY mag DESC, id))::INT AS position,
       id, mag, time, place_description
FROM {_EVENTS_SQL} WHERE mag IS NOT NULL QUALIFY position <= 10"""

COUNTRY_YEAR_OVER_YEAR_SQL = f"""
WITH dated AS {_DATED_SQL},
months AS (
    SELECT c.country_code, year, month_no, count(id) AS event_count
    FROM (SELECT DISTINCT country_code FROM dated) c
    CROSS JOIN (SELECT unnest(generate_series(min(year(time)), max(year(time)))) AS year FROM dated)
    CROSS JOIN range(1, 13) AS numbers(month_no)
    LEFT JOIN dated e
        ON e.country_code IS NOT DISTINCT FROM c.country_code AND year(time) = year AND month(time) = month_no
    GROUP BY ALL)
SELECT *, (event_count - prior_count) / nullif(prior_count, 0) AS growth
FROM (SELECT *, (sum(event_count) OVER (PARTITION BY country_code, year ORDER BY month_no))::BIGINT AS year_to_date,
             lag(event_count, 12) OVER (PARTITION BY country_code ORDER BY year, month_no) AS prior_count
      FROM months)"""

ROLLING_COUNTRY_ACTIVITY_SQL = f"""
WITH dated AS {_DATED_SQL},
spine AS (
    SELECT country_code, unnest(generate_series(min(time::DATE), max(time::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY country_code)
SELECT s.country_code, day, count(id) FILTER (time::DATE = day) AS event_count,
       count(id) FILTER (time::DATE > day - 7) AS count_7d, count(id) AS count_30d, max(mag) AS max_mag_30d
FROM spine s LEFT JOIN dated e
    ON e.country_code IS NOT DISTINCT FROM s.country_code AND time::DATE BETWEEN day - 29 AND day
GROUP BY s.country_code, day"""

COUNTRY_EVENT_TIMELINE_SQL = f"""
SELECT id, country_code, time, mag, row_number() OVER ordered AS position,
       (epoch_us(time) - epoch_us(lag(time) OVER ordered)) // 1000 AS gap_ms,
       mag IS NOT NULL AND mag > coalesce(
           max(mag) OVER (ordered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity') AS is_record
FROM {_EVENTS_SQL} WHERE time IS NOT NULL WINDOW ordered AS (PARTITION BY country_code ORDER BY time, id)"""

COUNTRY_ENERGY_RELEASE_SQL = f"""
SELECT country_code, year(time) AS year, count(*) AS event_count, sum(joules) AS energy_joules,
       max(joules) / sum(joules) AS strongest_share,
       sum(sum(joules)) OVER (PARTITION BY country_code ORDER BY year(time)) AS cumulative_joules
FROM (SELECT *, pow(10, 1.5 * mag + 4.8) AS joules FROM {_EVENTS_SQL} WHERE time IS NOT NULL AND mag BETWEEN -2 AND 10)
GROUP BY country_code, year(time)"""
