"""Feed protocols and two table-backed implementations. See ``http_feed`` for the remote feed."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, to_json

from tremorline.functions.instants import (
    from_epoch_millis,
    timestamp_literal,
    date_to_epoch_millis,
)
from tremorline.operators.flatten import flatten_features
from tremorline.operators.windows import (
    WINDOW,
    count_by_day,
    extent,
    days_to_windows,
    explode_window_days,
)
from tremorline.scratch import cached
from tremorline.sources.bronze import Bronze

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Feed(Protocol):
    """A source of features that is queried by date window."""

    def land(self, windows: DataFrame, bronze: Bronze) -> None:
        """Fetch the given windows and land their features in bronze."""


class CountingFeed(Feed, Protocol):
    """A feed that also provides daily feature counts, which a backfill needs to size its windows."""

    def daily_counts(self, days: DataFrame) -> DataFrame:
        """Add ``feature_count`` to each given ``day``."""


@dataclass(frozen=True)
class RecordedFeed:
    """A feed backed by responses that collectors have recorded. Requesting a window replays all its responses."""

    responses: DataFrame

    def land(self, windows: DataFrame, bronze: Bronze) -> None:
        if (date_range := extent(windows)) is None:
            return
        in_range = self.responses.filter(col("window_start").between(*date_range))
        with cached(
            in_range.join(windows, list(WINDOW), "left_semi")
        ) as matched_responses:
            bronze.land_responses(matched_responses)


@dataclass(frozen=True)
class ArchivedFeed:
    """A feed backed by a bulk export of typed features. Requested windows must not overlap."""

    features: DataFrame
    collector_id: int = 0

    def daily_counts(self, days: DataFrame) -> DataFrame:
        date_range = extent(days_to_windows(days))
        counts = count_by_day(
            flatten_features(
                self._between(*date_range) if date_range else self.features.limit(0)
            )
        )
        return days.join(counts, "day", "left").fillna({"feature_count": 0})

    def land(self, windows: DataFrame, bronze: Bronze) -> None:
        if (date_range := extent(windows)) is None:
            return
        requests = windows.select(
            *WINDOW,
            lit(self.collector_id).cast("bigint").alias("collector_id"),
            lit(None).cast("bigint").alias("response_id"),
            timestamp_literal(datetime.now(UTC).replace(tzinfo=None)).alias(
                "fetched_at"
            ),
            lit(False).alias("short"),
        )
        # Explode to one row per day so that a single scan serves every window.
        days = explode_window_days(requests)
        features = self._between(*date_range).select(
            from_epoch_millis("properties.time").cast("date").alias("day"),
            lit(None).cast("int").alias("position"),
            to_json(struct("*"), _JSON_WRITE_OPTIONS).alias("feature"),
        )
        bronze.land(requests, features.join(broadcast(days), "day"))

    def _between(self, start: date, end: date) -> DataFrame:
        """Filter features to ``[start, end)``, comparing raw epoch milliseconds to allow predicate pushdown."""
        time = col("properties.time")
        return self.features.filter(
            (time >= date_to_epoch_millis(start)) & (time < date_to_epoch_millis(end))
        )
