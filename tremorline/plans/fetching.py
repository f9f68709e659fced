"""Bronze jobs: ingest API responses incrementally and resume incomplete backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from tremorline import sql
from tremorline.functions.geojson import parse_feature
from tremorline.operators.filters import split_by_time
from tremorline.scratch import materialize, new_scratch_path
from tremorline.session import run_concurrently
from tremorline.settings import RUN_DATE
from tremorline.sources.bronze import WINDOW_RANGE_KEY, Bronze
from tremorline.sources.dataset import read_table
from tremorline.sources.responses import RESPONSE_ORDER, build_fetch_report
from tremorline.sources.tables import Table

_WINDOW_KEYS = list(WINDOW_RANGE_KEY)
_WINDOW_STATE_SCHEMA = """
    collector_id bigint, window_start date, window_end date, state string, attempts bigint,
    last_answer struct<fetched_at: timestamp_ntz, response_id: bigint>"""


def count_landed_features(bronze: Bronze) -> DataFrame:
    """Return the response ID and the number of readable features for each landed window."""
    counts = bronze.read().groupBy(*_WINDOW_KEYS).count()
    return (
        bronze.windows()
        .join(counts, _WINDOW_KEYS, "left")
        .select(
            *_WINDOW_KEYS, "response_id", zeroifnull("count").alias("feature_count")
        )
    )


class ResumableLoad:
    """Ingests the first successful response per window, persisting each window's state between runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.bronze = Bronze(
            spark, f"{root}/bronze", key=WINDOW_RANGE_KEY, monthly_folders=True
        )
        self.states = Table(spark, f"{root}/window_states", _WINDOW_STATE_SCHEMA)

    def first_pass(self, responses: DataFrame) -> None:
        """Process only the earliest response for each window not yet attempted."""
        new_windows = responses.join(
            self.states.read(), _WINDOW_KEYS, "left_anti"
        ).groupBy(*_WINDOW_KEYS)
        first_response_id = F.min(struct(*RESPONSE_ORDER))["response_id"].alias(
            "response_id"
        )
        self._work_through(
            new_windows.agg(first_response_id, lit(0).alias("attempts")),
            responses,
            "first_pass",
        )

    def resume(self, responses: DataFrame) -> None:
        """Process the remaining responses for each window not yet landed, stopping at the first success."""
        is_retry = (col("state") == "missing") & (
            struct(*RESPONSE_ORDER) > col("last_answer")
        )
        pending = responses.join(self.states.read(), _WINDOW_KEYS, "left").filter(
            col("state").isNull() | is_retry
        )
        self._work_through(pending, responses, "resumed")

    def missing(self) -> DataFrame:
        """Return the attempted windows that have no successful response yet."""
        return (
            self.states.read()
            .filter(col("state") == "missing")
            .select(*_WINDOW_KEYS, "attempts")
        )

    def report(self) -> DataFrame:
        """Return each window's state and attempt count, with its response ID and feature count in bronze."""
        return (
            self.states.read()
            .drop("last_answer")
            .join(count_landed_features(self.bronze), _WINDOW_KEYS, "left")
        )

    def _work_through(
        self, pending: DataFrame, responses: DataFrame, landed_state: str
    ) -> None:
        """Process each window's ``pending`` responses through the first success, incrementing its ``attempts``."""
        current_states = self.states.read()
        sort_key = struct(*RESPONSE_ORDER)
        pending = materialize(pending.select("response_id", "attempts"))
        report = materialize(build_fetch_report(responses.join(pending, "response_id")))

        first_success = (
            report.filter(col("outcome") == "ok")
            .groupBy(*_WINDOW_KEYS)
            .agg(F.min(sort_key).alias("good"))
        )
        attempted = report.join(first_success, _WINDOW_KEYS, "left").filter(
            col("good").isNull() | (sort_key <= col("good"))
        )
        state_updates = materialize(
            attempted.groupBy(*_WINDOW_KEYS).agg(
                when(count("good") > 0, landed_state)
                .otherwise("missing")
                .alias("state"),
                (zeroifnull(F.max("attempts")) + count("*")).alias("attempts"),
                F.max(sort_key).alias("last_answer"),
            )
        )
        successful = state_updates.filter(col("state") != "missing").select(
            *_WINDOW_KEYS, "last_answer.*"
        )
        run_concurrently(
            responses.sparkSession,
            lambda: self.bronze.land_answers(successful, responses),
            lambda: self.bronze.record_failures(report),
        )
        self.states.replace(
            current_states.join(state_updates, _WINDOW_KEYS, "left_anti").unionByName(
                state_updates
            )
        )


def bronze_response_landing(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the responses fetched before ``run_date``, then the rest in a second run, and return the bronze rows."""
    bronze = Bronze(spark, new_scratch_path(spark, "bronze"), monthly_folders=True)
    for responses in split_by_time(
        read_table(spark, data_dir, "feed_responses"), "fetched_at", [run_date]
    ):
        bronze.land_responses(responses)
    event_id = parse_feature("feature", "id string")["id"].alias("id")
    return bronze.read().select(
        "collector_id", "window_start", "position", "response_id", event_id, "feature"
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first pass of a backfill, resume it in a second run, and return each window's state."""
    root = new_scratch_path(spark, "resumable-load")
    responses = read_table(spark, data_dir, "feed_responses")
    ResumableLoad(spark, root).first_pass(responses)
    resumed_load = ResumableLoad(spark, root)
    resumed_load.resume(responses)
    return resumed_load.report()


BRONZE_RESPONSE_LANDING_SQL = f"""
WITH last_good AS {sql.greatest(sql.VALID_RESPONSES, "collector_id, window_start", ("fetched_at", "response_id"))}
SELECT collector_id, window_start, position, response_id, id, feature::VARCHAR AS feature
FROM {sql.flat_features("last_good")}"""

BACKFILL_RESUME_SQL = f"""
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY collector_id, window_start, window_end
                                 ORDER BY fetched_at, response_id) AS attempt
    FROM {sql.RESPONSES})
SELECT collector_id, window_start, window_end,
       CASE WHEN features IS NULL THEN 'missing' WHEN attempt = 1 THEN 'first_pass' ELSE 'resumed' END AS state,
       attempt AS attempts, if(features IS NULL, NULL, response_id) AS response_id, len(features) AS feature_count
FROM answers
QUALIFY row_number() OVER (PARTITION BY collector_id, window_start, window_end
                           ORDER BY features IS NULL, if(features IS NULL, -attempt, attempt)) = 1"""
