"""Unit tests for the load and report transforms, using small tables that are easy to verify by hand."""

import math
from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests import brute_force
from tests.support import feature, make_df, to_sorted_tuples
from tremorline.operators import calendars, filters, windows
from tremorline.operators.dedupe import dedupe_events
from tremorline.operators.flatten import flatten_features
from tremorline.quality.landed import landing_manifest
from tremorline.schemas import FEED_FEATURES_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from tremorline.sources.dataset import read_table

NEW_YEAR = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)


def make_events_df(spark, *times):
    return make_df(spark, SILVER_SCHEMA, ({"time": time} for time in times))


def test_incomplete_or_missing_coordinates_become_nulls(spark):
    features = [
        feature("flat", at=(1.5, 2.5)),
        feature("deep", at=(1.5, 2.5, -3.0)),
        {"id": "bare"},
    ]
    flattened_df = flatten_features(make_df(spark, FEED_FEATURES_SCHEMA, features))
    assert to_sorted_tuples(
        flattened_df, "id", "longitude", "latitude", "elevation"
    ) == [
        ("bare", None, None, None),
        ("deep", 1.5, 2.5, -3.0),
        ("flat", 1.5, 2.5, None),
    ]


def test_dedupe_keeps_latest_update_and_breaks_ties_on_other_columns(spark):
    rows = [
        {"id": "a", "updated": None, "sig": 9},
        {"id": "a", "updated": NEW_YEAR, "sig": 1},
        {"id": "a", "updated": NEW_YEAR, "sig": 2},
        {"id": "A", "longitude": 170.0, "sig": 3},
        {"id": "A", "longitude": math.nan, "sig": 4},
        {"id": None, "sig": 5},
    ]
    assert to_sorted_tuples(
        dedupe_events(make_df(spark, SILVER_SCHEMA, rows).repartition(3)), "id", "sig"
    ) == [("A", 4), ("a", 2)]


def test_lookback_has_exclusive_start_and_no_upper_bound(spark):
    events_df = make_events_df(
        spark, None, NEW_YEAR, NEW_YEAR + TICK, NEW_YEAR + 99 * DAY
    )
    recent_df = filters.filter_recent_events(events_df, date(2024, 1, 8))
    assert to_sorted_tuples(recent_df, "time") == [
        (NEW_YEAR + TICK,),
        (NEW_YEAR + 99 * DAY,),
    ]


def test_previous_day_filter_includes_start_and_excludes_end(spark):
    events_df = make_events_df(spark, None, NEW_YEAR - TICK, NEW_YEAR, NEW_YEAR + DAY)
    assert to_sorted_tuples(
        filters.filter_previous_day(events_df, date(2024, 1, 2)), "time"
    ) == [(NEW_YEAR,)]


def test_time_range_is_inclusive_and_keeps_nulls_only_when_unbounded(spark):
    events_df = make_events_df(spark, None, NEW_YEAR - TICK, NEW_YEAR, NEW_YEAR + TICK)
    assert to_sorted_tuples(
        filters.filter_time_range(events_df, NEW_YEAR, NEW_YEAR), "time"
    ) == [(NEW_YEAR,)]
    assert filters.filter_time_range(events_df).count() == 4


def test_cross_filter_is_null_safe_and_does_not_duplicate_rows(spark):
    rows = [
        {"id": "a", "sig_class": "Low"},
        {"id": "b", "country_code": "AA", "sig_class": "Low"},
    ]
    selections_df = make_df(
        spark, "country_code string, sig_class string", [{"sig_class": "Low"}] * 2
    )
    assert to_sorted_tuples(
        filters.cross_filter(make_df(spark, GOLD_SCHEMA, rows), selections_df), "id"
    ) == [("a",)]


def test_calendar_covers_full_years_including_leap_day(spark):
    calendar_df = calendars.build_calendar(
        make_events_df(spark, NEW_YEAR - TICK, NEW_YEAR, None), "time"
    )
    assert calendar_df.count() == 731
    assert to_sorted_tuples(calendar_df.filter("Date = '2024-02-29'")) == [
        (date(2024, 2, 29), 2024, 2, "February", 1, "Qtr 1", 29)
    ]
    assert calendars.build_calendar(make_events_df(spark, None), "time").isEmpty()


def plan_windows(spark, counts: list[int], caps: list[int]) -> list[tuple]:
    """Return the planned windows as (cap, start, exclusive end, count, over_cap), using zero-based day offsets."""
    start_date = NEW_YEAR.date()
    rows = [
        {"day": start_date + index * DAY, "feature_count": count}
        for index, count in enumerate(counts)
        if count
    ]
    daily_counts_df = make_df(spark, "day date, feature_count bigint", rows)
    windows_df = windows.split_range_into_windows(
        daily_counts_df, start_date, start_date + len(counts) * DAY, caps
    )
    return [
        (cap, (start - start_date).days, (end - start_date).days, *rest)
        for cap, start, end, *rest in to_sorted_tuples(windows_df)
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([4, 5, 1, 8, 2], [(0, 2, 9, False), (2, 4, 9, False), (4, 5, 2, False)]),
        ([0, 10, 0, 3], [(0, 1, 0, False), (1, 2, 10, True), (2, 4, 3, False)]),
        ([], []),
    ],
)
def test_windows_stay_below_cap_and_isolate_oversized_days(spark, counts, expected):
    assert [window[1:] for window in plan_windows(spark, counts, [10])] == expected


def test_windows_cover_range_exactly_and_are_maximal(spark):
    counts = Random(4).choices([0, 0, 1, 2, 5, 30], k=200)
    caps = [1, 7, 40, 10_000]
    planned_windows = plan_windows(spark, counts, caps)
    for cap in caps:
        covered_days = [
            day
            for window in planned_windows
            if window[0] == cap
            for day in range(window[1], window[2])
        ]
        assert covered_days == list(range(len(counts)))
    for cap, start, end, total, over_cap in planned_windows:
        assert total == sum(counts[start:end])
        assert over_cap == (total >= cap) and (end - start == 1 or not over_cap)
        assert end == len(counts) or total + counts[end] >= cap


def expected_renames(files: list[tuple]) -> list[tuple]:
    rows = []
    for collector_id in {collector_id for collector_id, _ in files}:
        safe_names = brute_force.resolve_safe_names(
            [
                name
                for file_collector_id, name in files
                if file_collector_id == collector_id
            ]
        )
        rows += [
            (collector_id, old_name, new_name, old_name != new_name)
            for old_name, new_name in safe_names.items()
        ]
    return sorted(rows)


def test_landing_manifest(spark, data_dir):
    files = to_sorted_tuples(
        read_table(spark, data_dir, "landed_files"), "collector_id", "file_name"
    )
    assert to_sorted_tuples(landing_manifest(spark, data_dir)) == expected_renames(
        files
    )
