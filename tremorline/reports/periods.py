"""Metrics by calendar period. Events are pre-aggregated by day, so labels are computed per day, not per event."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    grouping_id,
    inline,
    lit,
    month,
    struct,
    year,
    zeroifnull,
)

from tremorline import sql
from tremorline.functions.instants import day_of
from tremorline.functions.severity import rollup_event_metrics, event_metrics
from tremorline.operators.calendars import (
    DATE_HIERARCHY,
    calendar_attributes,
    build_calendar,
    date_spine,
    order_calendar_labels,
)
from tremorline.sources.dataset import read_silver

# Timestamp columns that use the calendar as a role-playing date dimension.
DATE_ROLES = ("time", "updated")


def roll_up_dates(events: DataFrame) -> DataFrame:
    """Roll up metrics per ``role`` at each ``level`` from "all" to "day". Null timestamps count only toward "all"."""
    dates = array(
        *(
            struct(lit(role).alias("role"), day_of(role).alias("date"))
            for role in DATE_ROLES
        )
    )
    daily = (
        events.select("id", "mag", inline(dates))
        .groupBy("role", "date")
        .agg(*event_metrics())
    )
    all_roles = events.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DATE_ROLES))).alias("role")
    )
    labelled = daily.unionByName(all_roles, allowMissingColumns=True).select(
        "*", *calendar_attributes(col("date"))
    )

    levels = ["all", *(name.lower() for name in DATE_HIERARCHY)]
    depth = len(DATE_HIERARCHY) - bit_count(grouping_id())
    grouping_sets = [
        ["role", *DATE_HIERARCHY[:length]] for length in range(len(levels))
    ]
    rollup = labelled.groupingSets(grouping_sets, "role", *DATE_HIERARCHY).agg(
        lit(levels)[depth].alias("level"), *rollup_event_metrics()
    )
    filtered = rollup.filter((col("level") == "all") | col("Year").isNotNull())
    period_columns = [col(name).alias(name.lower()) for name in DATE_HIERARCHY]
    return filtered.select("role", "level", *period_columns, "event_count", "max_mag")


def aggregate_by_event_and_update_month(events: DataFrame) -> DataFrame:
    """Aggregate metrics for each combination of event month and update month."""
    return events.groupBy(
        year("time").cast("bigint").alias("event_year"),
        month("time").cast("bigint").alias("event_month_no"),
        year("updated").cast("bigint").alias("update_year"),
        month("updated").cast("bigint").alias("update_month_no"),
    ).agg(*event_metrics())


def aggregate_by_month_of_year(events: DataFrame) -> DataFrame:
    """Aggregate metrics for each of the twelve months across all years, in calendar order."""
    reference_year = date_spine(
        events.sparkSession, date(2001, 1, 1), date(2001, 12, 31)
    )
    months = reference_year.select(*calendar_attributes(col("day"))).filter(
        col("Day") == 1
    )
    metrics = events.groupBy(month("time").alias("MonthNo")).agg(*event_metrics())
    return order_calendar_labels(months.join(metrics, "MonthNo", "left")).select(
        col("Month").alias("month"),
        col("Quarter").alias("quarter"),
        col("MonthNo").cast("int").alias("position"),
        zeroifnull("event_count").alias("event_count"),
        "max_mag",
    )


def event_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one date dimension per role for the stored events."""
    events = read_silver(spark, data_dir)
    by_time, by_update = (
        build_calendar(events, role).select(lit(role).alias("role"), "*")
        for role in DATE_ROLES
    )
    return by_time.unionByName(by_update)


def date_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored events by year, quarter, month and day."""
    return roll_up_dates(read_silver(spark, data_dir))


def event_by_update_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored events by event month and update month to show update lag."""
    return aggregate_by_event_and_update_month(read_silver(spark, data_dir))


def calendar_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored events by month of year."""
    return aggregate_by_month_of_year(read_silver(spark, data_dir))


_BY_ROLE_SQL = """(
    SELECT 'time' AS role, time AS moment, id, mag FROM stored_events
    UNION ALL SELECT 'updated', updated, id, mag FROM stored_events)"""

EVENT_CALENDARS_SQL = f"""
SELECT role, "Date", year("Date") AS "Year", month("Date") AS MonthNo, monthname("Date") AS "Month",
       (month("Date") + 2) // 3 AS QuarterNo, 'Qtr ' || quarter("Date") AS "Quarter", day("Date") AS "Day"
FROM (SELECT role, unnest(generate_series(make_date(year(min(moment)), 1, 1), make_date(year(max(moment)), 12, 31),
                                          INTERVAL 1 DAY))::DATE AS "Date"
      FROM {_BY_ROLE_SQL} GROUP BY role)"""

DATE_HIERARCHY_ROLLUP_SQL = f"""
SELECT role, level, year(moment) AS year, if(depth > 1, 'Qtr ' || quarter(moment), NULL) AS quarter,
       if(depth > 2, monthname(moment), NULL) AS month, if(depth > 3, day(moment), NULL) AS day, {sql.EVENT_METRICS}
FROM {_BY_ROLE_SQL}, (VALUES ('year', 1), ('quarter', 2), ('month', 3), ('day', 4)) AS levels(level, depth)
WHERE moment IS NOT NULL GROUP BY ALL
UNION ALL SELECT unnest(['time', 'updated']), 'all', NULL, NULL, NULL, NULL, {sql.EVENT_METRICS} FROM stored_events"""

EVENT_BY_UPDATE_MONTH_SQL = f"""
SELECT year(time) AS event_year, month(time) AS event_month_no,
       year(updated) AS update_year, month(updated) AS update_month_no, {sql.EVENT_METRICS}
FROM stored_events GROUP BY ALL"""

CALENDAR_LABEL_PROFILE_SQL = f"""
SELECT monthname(make_date(2001, number, 1)) AS month, 'Qtr ' || ((number + 2) // 3) AS quarter,
       number::INT AS position, {sql.EVENT_METRICS}
FROM range(1, 13) AS months(number) LEFT JOIN stored_events ON month(time) = number GROUP BY number ORDER BY number"""
