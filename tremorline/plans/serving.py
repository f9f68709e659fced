"""Serve gold for reporting as a live view, a snapshot, a model with date dimensions, and daily aggregates."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorline import sql
from tremorline.functions.instants import day_of
from tremorline.functions.severity import rollup_event_metrics, event_metrics
from tremorline.operators.calendars import (
    CALENDAR_SCHEMA,
    build_calendar,
    join_event_date,
    join_updated_date,
)
from tremorline.operators.filters import split_by_time
from tremorline.reports.dashboard import BUBBLE_KEYS
from tremorline.schemas import GOLD_SCHEMA, GOLD_COLUMNS
from tremorline.scratch import materialize, new_scratch_path
from tremorline.session import run_concurrently
from tremorline.settings import GOLD_VIEW
from tremorline.sources.dataset import read_gold
from tremorline.sources.tables import BatchTable, Table

SNAPSHOT_VIEW = "events_gold_snapshot"


def create_gold_view(
    gold: Table, name: str = GOLD_VIEW, temporary: bool = True
) -> None:
    """Register a SQL view of the gold columns that reflects every append. It is session-scoped if ``temporary``."""
    gold.offer_view(name, GOLD_COLUMNS, temporary)


def refresh_gold_snapshot(
    gold: DataFrame, snapshot: Table, name: str = SNAPSHOT_VIEW
) -> None:
    """Overwrite the gold snapshot and register it as a SQL view. It stays unchanged until the next refresh."""
    snapshot.replace(gold.select(*GOLD_COLUMNS))
    create_gold_view(snapshot, name)


class ImportedModel:
    """A gold snapshot with separate date dimensions for event time and update time."""

    def __init__(self, spark: SparkSession, root: str):
        self.snapshot = Table(spark, f"{root}/snapshot", GOLD_SCHEMA)
        self.event_calendar = Table(spark, f"{root}/event_calendar", CALENDAR_SCHEMA)
        self.update_calendar = Table(spark, f"{root}/update_calendar", CALENDAR_SCHEMA)

    def reload(self, gold: DataFrame) -> None:
        """Overwrite the snapshot and both date dimensions."""
        refresh_gold_snapshot(gold, self.snapshot)
        snapshot_df = self.snapshot.read()
        run_concurrently(
            gold.sparkSession,
            lambda: self.event_calendar.replace(build_calendar(snapshot_df, "time")),
            lambda: self.update_calendar.replace(
                build_calendar(snapshot_df, "updated")
            ),
        )

    def read(self) -> DataFrame:
        """Return all snapshot rows joined to both date dimensions."""
        with_event_date = join_event_date(
            self.snapshot.read(), self.event_calendar.read()
        )
        return join_updated_date(with_event_date, self.update_calendar.read())


class DailySummary:
    """Event count and maximum magnitude per day, country and class, updated incrementally without rescanning gold."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = BatchTable(
            spark,
            root,
            "day date, country_code string, sig_class string, event_count bigint, max_mag double",
            merge=lambda metrics: metrics.groupBy("day", *BUBBLE_KEYS).agg(
                *rollup_event_metrics()
            ),
            max_parts=1,
        )

    def add(self, batch_id: int, batch: DataFrame) -> None:
        """Aggregate a batch of new gold rows from any dates into the summary. Replaying the last batch is idempotent."""
        self._table.update(
            batch_id,
            batch.groupBy(day_of("time").alias("day"), *BUBBLE_KEYS).agg(
                *event_metrics()
            ),
        )

    def read(self) -> DataFrame:
        """Return the metrics aggregated over all processed batches."""
        return self._table.read()


def import_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the imported model and return each event with its attributes from both date dimensions."""
    model = ImportedModel(spark, new_scratch_path(spark, "model"))
    model.reload(read_gold(spark, data_dir))
    return model.read().drop(
        "longitude",
        "latitude",
        "elevation",
        "title",
        "place_description",
        "sig",
        "magType",
    )


def serve_view_and_snapshot(
    spark: SparkSession, data_dir: str, initial_load_end: date = date(2024, 1, 1)
) -> DataFrame:
    """Return metrics from the view and the snapshot after each stage: initial load, append and refresh."""
    root = new_scratch_path(spark, "serving")
    gold = Table(spark, f"{root}/gold", GOLD_SCHEMA)
    snapshot = Table(spark, f"{root}/snapshot", GOLD_SCHEMA)
    view_name, snapshot_name = (
        f"{name}_{uuid.uuid4().hex}" for name in (GOLD_VIEW, SNAPSHOT_VIEW)
    )
    stage_metrics = []

    def record_metrics(stage: str) -> None:
        view_df = spark.table(view_name).withColumn("source", lit("view"))
        combined = view_df.unionByName(
            spark.table(snapshot_name).withColumn("source", lit("snapshot"))
        )
        stage_metrics.append(
            materialize(
                combined.groupBy(lit(stage).alias("stage"), "source", *BUBBLE_KEYS).agg(
                    *event_metrics()
                )
            )
        )

    initial_load, incremental_load = split_by_time(
        read_gold(spark, data_dir), "time", [initial_load_end]
    )
    gold.append(initial_load)
    create_gold_view(gold, view_name)
    refresh_gold_snapshot(gold.read(), snapshot, snapshot_name)
    record_metrics("loaded")
    gold.append(incremental_load)
    record_metrics("appended")
    refresh_gold_snapshot(gold.read(), snapshot, snapshot_name)
    record_metrics("reloaded")
    return reduce(DataFrame.unionByName, stage_metrics)


def incremental_daily_summary(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[date] = (date(2024, 1, 1), date(2024, 6, 24)),
) -> DataFrame:
    """Build the daily summary from gold batches split by update time, replaying the last batch once."""
    summary = DailySummary(spark, new_scratch_path(spark, "daily-summary"))
    batches = list(
        enumerate(split_by_time(read_gold(spark, data_dir), "updated", batch_ends))
    )
    for batch_id, batch in [*batches, batches[-1]]:
        summary.add(batch_id, batch)
    return summary.read()


IMPORT_MODEL_REFRESH_SQL = f"""
SELECT id, mag, time, updated, country_code, sig_class,
       year(time) AS event_year, 'Qtr ' || quarter(time) AS event_quarter,
       monthname(time) AS event_month, day(time) AS event_day,
       year(updated) AS update_year, 'Qtr ' || quarter(updated) AS update_quarter,
       monthname(updated) AS update_month, day(updated) AS update_day
FROM {sql.STORED_GOLD}"""

SERVE_VIEW_AND_SNAPSHOT_SQL = f"""
SELECT stage, source, country_code, sig_class, {sql.EVENT_METRICS}
FROM (VALUES ('loaded', 'view', false), ('loaded', 'snapshot', false),
             ('appended', 'view', true), ('appended', 'snapshot', false),
             ('reloaded', 'view', true), ('reloaded', 'snapshot', true)) AS shown(stage, source, everything)
JOIN {sql.STORED_GOLD} ON everything OR time < '2024-01-01'
GROUP BY ALL"""

INCREMENTAL_DAILY_SUMMARY_SQL = f"""
SELECT time::DATE AS day, country_code, sig_class, {sql.EVENT_METRICS} FROM {sql.STORED_GOLD} GROUP BY ALL"""
