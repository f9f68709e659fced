"""Client for the remote feed. Executors send ``count`` and ``query`` requests for each date window."""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline.operators.windows import days_to_windows
from tremorline.scratch import materialize
from tremorline.sources.bronze import WINDOW_RANGE_KEY, Bronze
from tremorline.sources.responses import HTTP_OK

# The feed's two routes; each takes the window's start and end date.
_COUNT_ROUTE = "/count?starttime=%s&endtime=%s"
_QUERY_ROUTE = "/query?format=geojson&starttime=%s&endtime=%s"

_RESPONSE_SCHEMA = """
    collector_id bigint, window_start date, window_end date, fetched_at timestamp_ntz,
    attempts int, status int, body string"""


def _default_opener(request: Mapping) -> Callable:
    return urllib.request.urlopen


def holds_features(body: str) -> bool:
    """Return whether the body is a valid JSON object with a ``features`` array."""
    try:
        return isinstance(json.loads(body)["features"], list)
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def holds_count(body: str) -> bool:
    """Return whether the body is a valid feature count (a non-negative integer)."""
    return body.isascii() and body.strip().isdigit()


@dataclass(frozen=True)
class HttpClient:
    """HTTP client limited to ``tasks * threads`` concurrent requests, regardless of cluster size.

    ``opener_for`` takes a window's request row and returns a ``urlopen``-compatible function, so each collector
    can use its own credentials or proxy.
    """

    tasks: int = 8
    threads: int = 4
    attempts: int = 4
    pause_seconds: float = 1.0
    timeout_seconds: float = 120.0
    opener_for: Callable[[Mapping], Callable] = _default_opener

    def answer(self, request: Mapping, readable: Callable[[str], bool]) -> dict:
        """Fetch the request's ``url``, retrying network errors, 429, 5xx and malformed bodies with exponential backoff."""
        open_url = self.opener_for(request)
        for attempt in range(1, self.attempts + 1):
            status, body = self._get(open_url, request["url"])
            is_unavailable = (
                status is None
                or status == http.HTTPStatus.TOO_MANY_REQUESTS
                or status >= 500
            )
            is_retryable = is_unavailable or status == HTTP_OK and not readable(body)
            if not is_retryable or attempt == self.attempts:
                break
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        return {
            **request,
            "fetched_at": fetched_at,
            "attempts": attempt,
            "status": status,
            "body": body,
        }

    def answer_all(
        self, requests: DataFrame, readable: Callable[[str], bool]
    ) -> DataFrame:
        """Send the requests from the executors and return one response row per request."""
        schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))
        fetch = partial(self.answer, readable=readable)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            with ThreadPoolExecutor(self.threads) as pool:
                # Response bodies can be large, so fetch in small chunks to limit memory use.
                for chunk in batched(rows, 4 * self.threads):
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(fetch, chunk)), schema=schema
                    )

        return requests.repartition(self.tasks, *WINDOW_RANGE_KEY).mapInArrow(
            fetch_partition, _RESPONSE_SCHEMA
        )

    def _get(self, open_url: Callable, url: str) -> tuple[int | None, str | None]:
        try:
            with open_url(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            error.close()
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class HttpFeed:
    """The remote feed at ``endpoint``. ``collector_id`` is the default for windows without that column."""

    spark: SparkSession
    endpoint: str
    client: HttpClient = HttpClient()
    collector_id: int = 0

    def read_feed(self, windows: DataFrame) -> DataFrame:
        """Fetch one response per window, with its status, GeoJSON body and the ``announced_count`` fetched beforehand."""
        expected_counts = self.counts(windows).withColumnRenamed(
            "feature_count", "announced_count"
        )
        return self._ask(windows, _QUERY_ROUTE, holds_features).join(
            expected_counts, list(WINDOW_RANGE_KEY), "left"
        )

    def counts(self, windows: DataFrame) -> DataFrame:
        """Fetch the ``feature_count`` for each window, or null if the feed returns no valid count."""
        parsed_count = col("body").try_cast("bigint")
        valid_count = when(
            (col("status") == HTTP_OK) & (parsed_count >= 0), parsed_count
        )
        return self._ask(windows, _COUNT_ROUTE, holds_count).select(
            *WINDOW_RANGE_KEY, valid_count.alias("feature_count")
        )

    def daily_counts(self, days: DataFrame) -> DataFrame:
        counts = self.counts(days_to_windows(days))
        first_missing = counts.where(col("feature_count").isNull()).first()
        if first_missing is not None:
            raise ConnectionError(
                f"{self.endpoint} gave no count for {first_missing.window_start}."
            )
        return counts.select(col("window_start").alias("day"), "feature_count")

    def land(self, windows: DataFrame, bronze: Bronze) -> DataFrame:
        """Land the windows and return the fetch report. Truncated windows are still treated as missing."""
        return bronze.land_responses(self.read_feed(windows))

    def _ask(
        self, windows: DataFrame, route: str, readable: Callable[[str], bool]
    ) -> DataFrame:
        if "collector_id" not in windows.columns:
            windows = windows.withColumn(
                "collector_id", lit(self.collector_id).cast("bigint")
            )
        path = format_string(
            route, col("window_start").cast("string"), col("window_end").cast("string")
        )
        requests = windows.withColumn(
            "url", concat(lit(self.endpoint.rstrip("/")), path)
        )
        responses = self.client.answer_all(requests, readable)
        # Materialize the responses so that downstream actions do not resend the requests.
        return materialize(
            responses.withColumn("response_id", monotonically_increasing_id())
        )
