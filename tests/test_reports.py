"""Tests for report sort order, filters and query plan efficiency."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from tests.support import make_df, to_sorted_tuples
from tremorline.operators.filters import filter_recent_events
from tremorline.plans.serving import import_model_refresh
from tremorline.quality.fetches import response_features
from tremorline.quality.landed import landed_file_audit
from tremorline.reports import countries, dashboard, periods, places, selections
from tremorline.schemas import GOLD_SCHEMA


@pytest.fixture
def gold(spark) -> DataFrame:
    columns = ("id", "time", "mag", "country_code", "sig_class")
    rows = [
        ("a", datetime(2022, 1, 1), 2.0, "AA", "Low"),
        ("b", datetime(2023, 1, 1), None, "AA", "High"),
        (None, datetime(2023, 1, 1), 5.0, None, "High"),
        ("c", datetime(2024, 1, 1), 3.0, "BB", "Low"),
    ]
    return make_df(spark, GOLD_SCHEMA, (dict(zip(columns, row)) for row in rows))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_headline_metrics_count_non_null_ids_and_take_max_magnitude_of_all_rows(gold):
    assert to_sorted_tuples(dashboard.compute_headline_metrics(gold)) == [(3, 5.0)]


def test_class_filter_lists_distinct_classes(gold):
    assert to_sorted_tuples(selections.get_distinct_classes(gold)) == [
        ("High",),
        ("Low",),
    ]


def test_filters_apply_to_both_card_and_map(spark, gold):
    selections_df = make_df(
        spark, "country_code string", [{"country_code": "AA"}, {"country_code": "BB"}]
    )
    dashboard_df = dashboard.build_dashboard(
        gold, start=datetime(2023, 1, 1), classes=["High"], picks=selections_df
    )
    assert to_sorted_tuples(dashboard_df) == [
        ("card", None, None, 1, None),
        ("map", "AA", "High", 1, None),
    ]


def test_dashboard_returns_card_when_no_rows_match(gold):
    assert to_sorted_tuples(dashboard.build_dashboard(gold, classes=["Moderate"])) == [
        ("card", None, None, 0, None)
    ]


def test_country_severity_summary_is_sorted_by_count_descending(spark, sample):
    rows = dashboard.country_severity_summary(spark, sample).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))


def test_months_are_sorted_in_calendar_order(spark, sample):
    assert [
        row.position for row in periods.calendar_label_profile(spark, sample).collect()
    ] == list(range(1, 13))


def test_time_domain_is_sorted_ascending(spark, sample):
    times = [row.time for row in selections.time_domain(spark, sample).collect()]
    assert times == sorted(times)


def test_dashboard_pushes_down_time_filter_and_prunes_text_columns(
    spark, sample, plan_of
):
    plan = plan_of(dashboard.report_dashboard(spark, sample))
    assert "GreaterThanOrEqual(time,2023-01-01T00:00)" in plan
    assert "title" not in plan and "place_description" not in plan


@pytest.mark.parametrize(
    "query",
    [
        places.nearest_place,
        places.country_code_lookup,
        response_features,
        landed_file_audit,
    ],
)
def test_row_level_queries_avoid_shuffles_and_row_wise_python_udfs(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_strongest_per_country_applies_partial_top_k_before_shuffle(
    spark, sample, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        countries.strongest_per_country(spark, sample)
    )


def test_calendar_joins_avoid_sort_merge_join(spark, sample, plan_of):
    assert "SortMergeJoin" not in plan_of(import_model_refresh(spark, sample))
