"""A fake HTTP feed that serves an in-memory list of features without network access."""

import io
import json
import sys
import urllib.error
import urllib.response
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tremorline.sources.http_feed import HttpClient, HttpFeed

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_response(url: str, status: int, body: str = "") -> urllib.response.addinfourl:
    """Mimic ``urlopen``: return a response, or raise ``HTTPError`` for an error status."""
    if status >= 400:
        raise urllib.error.HTTPError(url, status, "refused", {}, io.BytesIO())
    return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, status)


@dataclass(frozen=True)
class _FakeFeedService:
    features: Sequence[dict]
    failing: Collection[str]
    withheld: Collection[str]

    def opener_for(self, _: Mapping) -> Callable:
        return self.open_url

    def open_url(self, url: str, timeout: float) -> urllib.response.addinfourl:
        if any(substring in url for substring in self.failing):
            return make_response(url, 503)
        params = dict(parse_qsl(urlsplit(url).query))
        matched = [
            feature
            for feature in self.features
            if params["starttime"] <= _event_date(feature) < params["endtime"]
        ]
        returned = [
            feature for feature in matched if feature["id"] not in self.withheld
        ]
        return make_response(
            url,
            200,
            (
                json.dumps({"features": returned})
                if "format" in params
                else f"{len(matched)}\n"
            ),
        )


def _event_date(feature: dict) -> str:
    return (
        datetime.fromtimestamp(feature["properties"]["time"] / 1000, UTC)
        .date()
        .isoformat()
    )


def fake_feed(
    spark: SparkSession,
    features: Sequence[dict],
    failing: Collection[str] = (),
    withheld: Collection[str] = (),
) -> HttpFeed:
    """Build a feed that returns 503 for URLs containing a ``failing`` substring, and counts but omits ``withheld`` ids."""
    client = HttpClient(
        tasks=2,
        pause_seconds=0,
        opener_for=_FakeFeedService(features, failing, withheld).opener_for,
    )
    return HttpFeed(spark, "https://feed.invalid/events/", client)
