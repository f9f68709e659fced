"""Tests for reruns, failures and restarts of the feed-to-gold loads. Malformed responses and files are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.fake_feed import fake_feed, make_response
from tests.support import feature, make_df, to_sorted_tuples
from tremorline.plans import fetching
from tremorline.plans.compaction import FeatureArchive
from tremorline.reports.dashboard import build_dashboard
from tremorline.schemas import (
    FEED_FEATURES_SCHEMA,
    LANDED_FILES_SCHEMA,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
)
from tremorline.sources.bronze import Bronze
from tremorline.sources.http_feed import HttpClient, holds_features
from tremorline.sources.tables import Table

SEED = date(2024, 1, 1)
RUN_DATE = date(2024, 1, 11)


def january(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 1, day, hour)


def answer(
    response_id: int,
    collector_id: int,
    day: int,
    features: list[dict],
    **overrides: object,
) -> dict:
    """Build a successful response row for a one-day window. Higher ids get later fetch times."""
    window = {"window_start": date(2024, 1, day), "window_end": date(2024, 1, day + 1)}
    fetch_fields = {
        "fetched_at": january(20) + timedelta(seconds=response_id),
        "body": json.dumps({"features": features}),
    }
    return {
        "response_id": response_id,
        "collector_id": collector_id,
        "status": 200,
        **window,
        **fetch_fields,
        **overrides,
    }


def test_only_newer_successful_response_overwrites_landed_window(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path))
    first_batch = [
        answer(10 + collector_id, collector_id, 1, [feature("first")])
        for collector_id in range(5)
    ]
    second_batch = [
        answer(20, 0, 1, [feature("later")]),
        answer(21, 1, 1, []),
        answer(22, 2, 1, [feature("refused")], status=500),
        answer(1, 3, 1, [feature("earlier")]),
    ]
    for responses in (first_batch, second_batch):
        bronze.land_responses(make_df(spark, RESPONSES_SCHEMA, responses))
    landed_rows = to_sorted_tuples(
        bronze.read(SEED, "struct<id: string>"), "collector_id", "feature.id"
    )
    assert landed_rows == [(0, "later"), (2, "first"), (3, "first"), (4, "first")]
    assert not any(":" in path.name for path in tmp_path.rglob("*"))


def test_bronze_preserves_numbers_not_representable_as_double(spark, tmp_path):
    feature_json = r'{"id":"a\"1.5e3\\","fine":[0.12345678901234567890123,-1E+400,true,null,-0.0],"7":"-"}'
    bodies = [
        f'{{"count": 1, "features": [ {feature_json} ]}}',
        '{"features": [{0.12345678901234567890123: 1}]}',
    ]
    bronze = Bronze(spark, str(tmp_path))
    bronze.land_responses(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            [answer(n, n, 1, [], body=body) for n, body in enumerate(bodies)],
        )
    )
    assert to_sorted_tuples(bronze.read(), "feature") == [(feature_json,)]


def test_fetch_is_reconciled_with_feed_count(spark, tmp_path):
    feed = fake_feed(
        spark,
        [feature("a", january(1)), feature("b", january(2))],
        ["geojson&starttime=2024-01-02"],
    )
    windows_df = make_df(
        spark,
        "window_start date, window_end date",
        [answer(0, 0, day, []) for day in (1, 2, 3)],
    )
    audit_df = feed.land(windows_df, Bronze(spark, str(tmp_path)))
    assert to_sorted_tuples(
        audit_df,
        "window_start",
        "attempts",
        "announced_count",
        "feature_count",
        "outcome",
    ) == [
        (date(2024, 1, 1), 1, 1, 1, "ok"),
        (date(2024, 1, 2), 4, 1, None, "failed"),
        (date(2024, 1, 3), 1, 0, 0, "ok"),
    ]


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        ([None, 429, 200], (3, 200)),
        (["cut off", 200], (2, 200)),
        ([404, 200], (1, 404)),
        ([500] * 9, (4, 500)),
    ],
)
def test_request_is_retried_only_on_transient_errors(statuses, expected):
    status_iter = iter(statuses)

    def open_url(url: str, timeout: float):
        if (status := next(status_iter)) is None:
            raise TimeoutError
        return (
            make_response(url, 200, '{"features": [{')
            if status == "cut off"
            else make_response(url, status, '{"features": []}')
        )

    client = HttpClient(pause_seconds=0, opener_for=lambda _: open_url)
    response = client.answer({"url": "https://feed.invalid"}, holds_features)
    assert (response["attempts"], response["status"]) == expected


def test_resumed_load_skips_landed_windows_and_reports_missing_ones(spark, tmp_path):
    responses = [
        *(
            answer(1, 1, 1, [feature("landed")]),
            answer(2, 1, 1, [feature("not needed")]),
        ),
        *(answer(3, 1, 2, [], status=None), answer(4, 1, 2, [feature("retried")])),
        *(answer(5, 1, 3, [], status=503), answer(6, 1, 3, [], body="<html>")),
    ]
    responses_df = make_df(spark, RESPONSES_SCHEMA, responses)
    fetching.ResumableLoad(spark, str(tmp_path)).first_pass(responses_df)
    load = fetching.ResumableLoad(spark, str(tmp_path))
    for _ in range(2):
        load.resume(responses_df)
    assert to_sorted_tuples(load.bronze.typed_features(), "id") == [
        ("landed",),
        ("retried",),
    ]
    assert to_sorted_tuples(load.missing(), "window_start", "attempts") == [
        (date(2024, 1, 3), 2)
    ]


def test_archive_rebuild_is_lossless_and_idempotent(spark, tmp_path):
    features = [
        feature("a", january(1), extra={"deep": [1, None]}),
        feature(None, mag="n/a"),
    ]
    file_contents = {
        "good_event_data.json": json.dumps(features, indent=4),
        "bad_event_data.json": "[{",
    }
    files_df = make_df(
        spark,
        LANDED_FILES_SCHEMA,
        [
            dict(collector_id=1, file_name=name, content=text)
            for name, text in file_contents.items()
        ],
    )
    archive = FeatureArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.rebuild(files_df)
    archived_rows = [
        (month, json.loads(text))
        for month, text in to_sorted_tuples(archive.read(), "event_month", "feature")
    ]
    assert archived_rows == list(zip(["2024-01", "unknown"], features))
    assert to_sorted_tuples(archive.unreadable_files.read()) == [
        (1, "bad_event_data.json")
    ]


def make_silver_event(month: int, event_id: str | None, **overrides: object) -> dict:
    """Build a silver row dated the first of the given month in 2023."""
    return {
        "id": event_id,
        "time": datetime(2023, month, 1),
        "updated": january(1),
        **overrides,
    }


@pytest.fixture
def shuffle_joins(spark):
    """Disable automatic broadcast joins so that small test data is shuffled like a large table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_archive_is_empty_without_input_files(spark, tmp_path):
    archive = FeatureArchive(spark, str(tmp_path))
    archive.rebuild(make_df(spark, LANDED_FILES_SCHEMA, []))
    assert archive.inventory().isEmpty()
