"""Bronze layer: raw feed features stored as JSON Lines, keyed by collector and window start."""

import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, struct, when

from tremorline.functions.geojson import STRICT_JSON_OPTIONS, feature_to_json_line
from tremorline.operators.dedupe import keep_max_per_key
from tremorline.operators.windows import WINDOW
from tremorline.schemas import FEATURE_SCHEMA, RESPONSE_METADATA_SCHEMA
from tremorline.scratch import materialize
from tremorline.session import run_concurrently
from tremorline.sources.folders import glob_exists, create_empty_df, append_files
from tremorline.sources.responses import (
    RESPONSE_ORDER,
    explode_features,
    build_fetch_report,
)
from tremorline.sources.tables import Table

# Keys for a landed window. The default omits the end date, so a refetch with the same start replaces the window.
WINDOW_START_KEY = ("collector_id", "window_start")
WINDOW_RANGE_KEY = ("collector_id", "window_start", "window_end")

_LINEAGE_SCHEMA = "collector_id bigint, window_start date, window_end date, response_id bigint, landing bigint"
_LEDGER_SCHEMA = f"{_LINEAGE_SCHEMA}, fetched_at timestamp_ntz, short boolean"


def _is_truncated(report: DataFrame) -> Column:
    return (
        col("feature_count") < col("announced_count")
        if "announced_count" in report.columns
        else lit(False)
    )


def _collect_landing_ids(windows: DataFrame) -> list[int]:
    """Collect the distinct landing ids to the driver. Each run adds at most one, so the list stays small."""
    return [row.landing for row in windows.select("landing").distinct().collect()]


class Bronze:
    """Raw features partitioned by window start and landing id, with a ledger of the landed windows.

    A landing appends its features and then commits its windows to the ledger. Readers see only the latest
    entry for each window, so a run replaces exactly the windows it fetched, never overwrites those of other
    collectors, and has no visible effect if it fails before committing.

    ``monthly_folders`` partitions by the month of the window start instead, which suits many small windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = WINDOW_START_KEY,
        monthly_folders: bool = False,
    ):
        self.failures = Table(
            spark, f"{root}/failures", f"{RESPONSE_METADATA_SCHEMA}, outcome string"
        )
        self._ledger = Table(spark, f"{root}/ledger", _LEDGER_SCHEMA)
        self._spark = spark
        self._files = f"{root}/features"
        self._key = list(key)
        self._monthly = monthly_folders

    def windows(self) -> DataFrame:
        """Return the latest ledger entry for each landed window."""
        return self._latest(self._ledger.read())

    def whole_windows(self) -> DataFrame:
        """Return the landed windows, excluding truncated ones (fewer features than the feed reported)."""
        return self.windows().filter(~col("short").eqNullSafe(True))

    def lacking(self, windows: DataFrame) -> DataFrame:
        """Return the given date windows that no collector has landed completely."""
        return windows.join(self.whole_windows(), list(WINDOW), "left_anti")

    def landings(self, exclude: DataFrame | None = None) -> list[int]:
        """Return the landing ids still referenced by a window, except those in the ``landing`` column of ``exclude``."""
        return _collect_landing_ids(
            self.windows()
            if exclude is None
            else self.windows().join(exclude, "landing", "left_anti")
        )

    def read(
        self,
        window_start: date | None = None,
        feature_type: str = "string",
        landing_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current features with their lineage columns, optionally filtered by window start or landing ids.

        Files from fully superseded landings are never opened.
        """
        schema = f"{_LINEAGE_SCHEMA}, position int, feature {feature_type}"
        path, windows = self._files, self.windows()
        if window_start is not None:
            partition_dir = (
                f"window_month={window_start:%Y-%m}"
                if self._monthly
                else f"window_start={window_start}"
            )
            path = f"{path}/{partition_dir}"
            windows = windows.filter(col("window_start") == window_start)
        if not glob_exists(self._spark, path):
            return create_empty_df(self._spark, schema).drop("landing")
        features = (
            self._spark.read.schema(schema)
            .options(basePath=self._files, **STRICT_JSON_OPTIONS)
            .json(path)
        )
        filtered = features.filter(
            col("landing").isin(
                _collect_landing_ids(windows)
                if landing_ids is None
                else list(landing_ids)
            )
        )
        return filtered.join(windows, [*self._key, "landing"], "left_semi").drop(
            "landing", "window_month"
        )

    def typed_features(
        self, window_start: date | None = None, landing_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current features without lineage columns, parsing the fields that silver keeps on read."""
        return self.read(window_start, FEATURE_SCHEMA, landing_ids).select("feature.*")

    def land_responses(self, responses: DataFrame) -> DataFrame:
        """Land the latest successful response for each window and return the fetch report for all responses.

        A response with fewer features than its optional ``announced_count`` still lands, but is flagged ``short``.
        """
        report = materialize(build_fetch_report(responses))
        latest_ok = self._latest(report.filter(col("outcome") == "ok"))
        run_concurrently(
            self._spark,
            lambda: self.land_answers(latest_ok, responses),
            lambda: self.record_failures(report),
        )
        return report

    def record_failures(self, report: DataFrame) -> None:
        """Record the unsuccessful and truncated responses from a fetch report in ``failures``."""
        flagged = report.withColumn(
            "outcome", when(_is_truncated(report), "short").otherwise(col("outcome"))
        )
        failed = flagged.filter(col("outcome") != "ok")
        self.failures.set_aside(
            failed.select(*WINDOW_RANGE_KEY, *RESPONSE_ORDER, "status", "outcome")
        )

    def land_answers(self, selected: DataFrame, responses: DataFrame) -> None:
        """Land the ``selected`` responses (one fetch report row per window), unless the same or a newer one has landed."""
        response_order = struct(*RESPONSE_ORDER)
        joined = selected.join(
            self.windows().select(*self._key, response_order.alias("landed")),
            self._key,
            "left",
        )
        newer = joined.filter(col("landed").isNull() | (response_order > col("landed")))
        # Materialize so Spark knows the actual size and can broadcast a small result instead of shuffling the bodies.
        newer = materialize(
            newer.select(
                *WINDOW_RANGE_KEY,
                *RESPONSE_ORDER,
                _is_truncated(selected).alias("short"),
            )
        )
        self.land(
            newer,
            explode_features(
                responses.join(newer, "response_id", "left_semi"), exact=True
            ),
        )

    def land(self, windows: DataFrame, features: DataFrame) -> None:
        """Append the features and commit their windows to the ledger. A window may have no features."""
        lineage_cols = [*WINDOW_RANGE_KEY, "response_id"]
        landing_id = lit(secrets.randbits(63)).cast("bigint").alias("landing")
        partition_col = "window_month" if self._monthly else "window_start"
        with_month = features.withColumn(
            "window_month", date_format("window_start", "yyyy-MM")
        )
        lines = with_month.select(
            feature_to_json_line(*lineage_cols, "position"), partition_col, landing_id
        ).hint("rebalance", partition_col)
        append_files(
            lines.write.format("text").partitionBy(partition_col, "landing"),
            self._files,
        )
        self._ledger.append(
            windows.select(*lineage_cols, landing_id, "fetched_at", "short")
        )

    def _latest(self, responses: DataFrame) -> DataFrame:
        other_cols = [
            name
            for name in responses.columns
            if name not in (*self._key, *RESPONSE_ORDER)
        ]
        return keep_max_per_key(responses, self._key, [*RESPONSE_ORDER, *other_cols])
