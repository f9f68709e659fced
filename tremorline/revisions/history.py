"""Revision history: event versions, point-in-time catalogue metrics, and significance class transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tremorline import sql
from tremorline.functions.instants import timestamp_literal
from tremorline.functions.severity import rollup_event_metrics, event_metrics, sig_class
from tremorline.operators.dedupe import keep_max_per_key
from tremorline.operators.ordering import Ordering, count_before, max_before, min_after
from tremorline.operators.sizing import find_hot_keys
from tremorline.scratch import materialize, new_scratch_path
from tremorline.settings import RUN_DATE, SEED_DATE, DELETED_STATUS
from tremorline.sources.dataset import read_deliveries
from tremorline.sources.tables import Table

TRACKED_COLUMNS = ("mag", "sig", "status")
VERSIONS_SCHEMA = """
    id string, version_no int, mag double, sig bigint, status string,
    valid_from timestamp_ntz, valid_to timestamp_ntz"""


def _build_versions_single_shuffle(deliveries: DataFrame) -> DataFrame:
    """Build event versions in a single shuffle. Each event's deliveries must fit in one task."""
    revisions = keep_max_per_key(
        deliveries.repartition("id"), ["id", "updated"], TRACKED_COLUMNS
    )
    event_window = Window.partitionBy("id").orderBy("updated")
    values = struct(*TRACKED_COLUMNS)
    changes = revisions.withColumn(
        "changed", ~values.eqNullSafe(lag(values).over(event_window))
    ).filter("changed")
    version_columns = {
        "version_no": row_number().over(event_window),
        "valid_to": lead("updated").over(event_window),
    }
    return changes.withColumns(version_columns)


def _build_versions_for_hot_keys(deliveries: DataFrame) -> DataFrame:
    """Build event versions without requiring an event's deliveries to fit in one task."""
    ordering = Ordering(keys=["id"], order=["updated"])
    revisions = keep_max_per_key(deliveries, ["id", "updated"], TRACKED_COLUMNS)
    values = struct(*TRACKED_COLUMNS).alias("values")
    with_previous = ordering.with_running(
        ordering.sliced(revisions), previous=max_before(struct("updated", values))
    )
    changes = materialize(
        with_previous.filter(~values.eqNullSafe(col("previous.values"))).drop(
            "previous"
        )
    )
    versions = ordering.with_running(
        changes, earlier=count_before(), valid_to=min_after(col("updated"))
    )
    return versions.withColumn("version_no", (col("earlier") + 1).cast("int"))


def build_event_versions(
    deliveries: DataFrame, long_history: int = 100_000
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged magnitude, significance and status.

    Ids with at least ``long_history`` deliveries are treated as hot keys and split across tasks.
    """
    columns = [
        "id",
        "version_no",
        *TRACKED_COLUMNS,
        col("updated").alias("valid_from"),
        "valid_to",
    ]
    revisions = deliveries.select("id", "updated", *TRACKED_COLUMNS).dropna(
        subset=["id", "updated"]
    )
    hot_keys = find_hot_keys(deliveries.dropna(subset="id"), "id", long_history)
    if hot_keys.isEmpty():
        return _build_versions_single_shuffle(revisions).select(*columns)
    regular_versions = _build_versions_single_shuffle(
        revisions.join(hot_keys, "id", "left_anti")
    ).select(*columns)
    return regular_versions.union(
        _build_versions_for_hot_keys(
            revisions.join(hot_keys, "id", "left_semi")
        ).select(*columns)
    )


def compute_metrics_as_of(deliveries: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time metrics per significance class as of midnight at the start of each date.

    Each revision is aggregated with the range of dates on which it was current, rather than once per date.
    """
    dates = sorted(set(dates))
    first_date_index = coalesce(
        *(
            when(col("delivered_at") < timestamp_literal(day), index)
            for index, day in enumerate(dates)
        )
    )
    visible = deliveries.withColumn("since", first_date_index).dropna(
        subset=["id", "since"]
    )
    latest_per_date = visible.groupBy("id", "since").agg(
        F.max(struct("updated", *TRACKED_COLUMNS)).alias("revision")
    )

    event_window = Window.partitionBy("id").orderBy("since")
    validity_ranges = latest_per_date.select(
        "id",
        "since",
        lead("since", default=len(dates)).over(event_window).alias("until"),
        F.max("revision").over(event_window).alias("current"),
    ).select("id", "since", "until", "current.*")
    range_metrics = (
        validity_ranges.filter(~col("status").eqNullSafe(DELETED_STATUS))
        .groupBy("since", "until", sig_class().alias("sig_class"))
        .agg(*event_metrics())
    )
    dates_in_range = F.slice(lit(dates), col("since") + 1, col("until") - col("since"))
    return (
        range_metrics.withColumn("as_of", explode(dates_in_range))
        .groupBy("as_of", "sig_class")
        .agg(*rollup_event_metrics())
    )


def count_class_transitions(deliveries: DataFrame) -> DataFrame:
    """Count first-to-latest class transitions per network, with each transition's share of its first class."""
    revision = struct("updated", "sig", "net")
    per_event = deliveries.dropna(subset=["id", "updated"]).groupBy("id")
    per_event = per_event.agg(
        F.min(revision).alias("first"), F.max(revision).alias("latest")
    )
    counts = per_event.groupBy(
        "latest.net",
        sig_class("first.sig").alias("first_class"),
        sig_class("latest.sig").alias("latest_class"),
    ).agg(count("*").alias("event_count"))
    first_class_total = F.sum("event_count").over(
        Window.partitionBy("net", "first_class")
    )
    return counts.withColumn("share", col("event_count") / first_class_total)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versions of every delivered event as a history table, and return it."""
    history = Table(spark, new_scratch_path(spark, "history"), VERSIONS_SCHEMA)
    history.replace(
        build_event_versions(read_deliveries(spark, data_dir, "properties.status"))
    )
    return history.read()


def catalogue_as_of(
    spark: SparkSession,
    data_dir: str,
    start_date: date = SEED_DATE,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Return the report metrics as of the start of each quarter in an inclusive date range."""
    quarter_starts = [
        date(year, month, 1)
        for year in range(start_date.year, end_date.year + 1)
        for month in (1, 4, 7, 10)
    ]
    deliveries = read_deliveries(spark, data_dir, "delivered_at", "properties.status")
    return compute_metrics_as_of(
        deliveries, [day for day in quarter_starts if start_date <= day <= end_date]
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class transitions between the first and latest revisions of delivered events."""
    return count_class_transitions(read_deliveries(spark, data_dir, "net"))


REVISION_HISTORY_SQL = f"""
WITH dated AS (SELECT * FROM {sql.DELIVERIES} WHERE id IS NOT NULL AND updated IS NOT NULL),
changes AS (
    SELECT * FROM {sql.greatest("dated", "id, updated", ("mag", "sig", "status"))}
    WINDOW ordered AS (PARTITION BY id ORDER BY updated)
    QUALIFY row_number() OVER ordered = 1 OR mag IS DISTINCT FROM lag(mag) OVER ordered
         OR sig IS DISTINCT FROM lag(sig) OVER ordered OR status IS DISTINCT FROM lag(status) OVER ordered)
SELECT id, (row_number() OVER ordered)::INT AS version_no, mag, sig, status,
       updated AS valid_from, lead(updated) OVER ordered AS valid_to
FROM changes WINDOW ordered AS (PARTITION BY id ORDER BY updated)"""

CATALOGUE_AS_OF_SQL = f"""
WITH known AS (
    SELECT *
    FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2024-07-01', INTERVAL 3 MONTH))::DATE AS as_of)
    JOIN {sql.DELIVERIES} ON delivered_at < as_of)
SELECT as_of, {sql.sig_class()} AS sig_class, {sql.EVENT_METRICS}
FROM {sql.greatest("known", "as_of, id", ("updated", *TRACKED_COLUMNS), "id IS NOT NULL")}
WHERE status IS DISTINCT FROM 'deleted' GROUP BY ALL"""

CLASS_TRANSITIONS_SQL = f"""
WITH ends AS (
    SELECT DISTINCT id, last_value(net) OVER life AS net, first_value(class) OVER life AS first_class,
                    last_value(class) OVER life AS latest_class
    FROM (SELECT *, {sql.sig_class()} AS class FROM {sql.DELIVERIES}) d WHERE id IS NOT NULL AND updated IS NOT NULL
    WINDOW life AS (PARTITION BY id ORDER BY updated, sig NULLS FIRST, d.net NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT net, first_class, latest_class, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY net, first_class) AS share
FROM ends GROUP BY net, first_class, latest_class"""
