"""Tests for the coordinate, ID, late-arrival and outage audits against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import feature, make_df, to_sorted_tuples, write_dataset
from tremorline.quality.distortions import suggest_coordinate_fixes, find_id_variants
from tremorline.quality.layers import lookback_coverage, find_delivery_gaps
from tremorline.reports.places import nearest_place_by_join
from tremorline.schemas import FEED_FEATURES_SCHEMA, SILVER_SCHEMA
from tremorline.streaming.health import stream_feed_health

START = datetime(2024, 1, 1)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def test_classifies_invalid_coordinates_and_suggests_fixes(spark, gazetteer):
    coords = {
        "fine": (20, 10),
        "wrapped": (-20, 350),
        "swapped": (100, -20),
        "zero": (0, 0),
        "lost": (100, 100),
    }
    rows = [
        {"id": event_id, "latitude": lat, "longitude": lon}
        for event_id, (lat, lon) in coords.items()
    ]
    fixes_df = suggest_coordinate_fixes(
        make_df(spark, SILVER_SCHEMA, [*rows, {"id": "nowhere"}]), gazetteer
    )
    assert to_sorted_tuples(fixes_df.drop("latitude", "longitude")) == [
        ("lost", "unusable", None, None, "NA", None),
        ("swapped", "swapped", -20, 100, "NA", "SO"),
        ("wrapped", "wrapped", -20, -10, "SO", "SO"),
        ("zero", "placeholder", None, None, "NA", None),
    ]


def test_reports_only_ids_with_multiple_variants(spark):
    df = make_df(
        spark,
        SILVER_SCHEMA,
        [
            {"id": event_id}
            for event_id in ("ab", "ab", "AB", " ab", "a b", "cd", "cd", None)
        ],
    )
    assert to_sorted_tuples(find_id_variants(df)) == [
        ("ab", " ab", 1, 3),
        ("ab", "AB", 1, 3),
        ("ab", "ab", 2, 3),
    ]


def test_midnight_event_requires_extra_lookback_day(spark, tmp_path):
    arrivals = [
        ("noon", hour(12), 13),
        ("noon", hour(12), 900),
        ("midnight", hour(0), 1),
        ("late", hour(12), 240),
    ]
    rows = [
        {**feature(event_id, time), "delivered_at": hour(offset)}
        for event_id, time, offset in [*arrivals, ("timeless", None, 1)]
    ]
    coverage_df = lookback_coverage(spark, write_dataset(tmp_path, feed_features=rows))
    assert to_sorted_tuples(coverage_df) == [(1, 1, 0.25), (2, 2, 0.5), (11, 3, 0.75)]


def test_reports_resolved_and_ongoing_delivery_gaps(spark):
    hours_by_net = {
        "steady": range(100),
        "back": [*range(30), *range(60, 100)],
        "gone": range(50),
        "rare": [0, 40, 80],
    }
    rows = [
        {"net": net, "delivered_at": hour(offset + 0.5)}
        for net, hours in hours_by_net.items()
        for offset in hours
    ]
    assert to_sorted_tuples(
        find_delivery_gaps(make_df(spark, FEED_FEATURES_SCHEMA, rows))
    ) == [
        ("back", hour(30), 30, False, pytest.approx(30 / 69)),
        ("gone", hour(50), 50, True, 0),
    ]


def test_feed_health_checks_one_hour_latency_and_required_fields(spark, tmp_path):
    features = [
        feature("a", hour(1), sig=1),
        feature("b", hour(0.99), sig=1),
        feature("c", hour(2), at=(0, 91), sig=1),
    ]
    rows = [{**record, "net": "aa", "delivered_at": hour(2)} for record in features] + [
        {"delivered_at": hour(-0.01)}
    ]
    health_df = stream_feed_health(spark, write_dataset(tmp_path, feed_features=rows))
    assert to_sorted_tuples(health_df) == [
        (None, date(2023, 12, 31), 1, 0, 0),
        ("aa", date(2024, 1, 1), 3, 2, 2),
    ]


def test_nearest_place_join_breaks_ties_by_place_id_and_has_no_distance_limit(
    spark, tmp_path
):
    places = [
        {"place_id": place_id, "latitude": lat, "longitude": 0, "cc": "AA"}
        for place_id, lat in ((2, -10), (1, 10))
    ]
    latitudes = {"between": 0, "remote": -900, "unknown": None}
    events = [
        {"id": event_id, "latitude": lat, "longitude": 0}
        for event_id, lat in latitudes.items()
    ]
    nearest_df = nearest_place_by_join(
        spark, write_dataset(tmp_path, places=places, stored_events=events)
    )
    assert to_sorted_tuples(nearest_df, "id", "place_id") == [
        ("between", 1),
        ("remote", 2),
        ("unknown", None),
    ]
