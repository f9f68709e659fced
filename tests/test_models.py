"""Tests that the models are accurate on held-out data and do not drop rows with missing features."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from tests.support import make_df, run_sql, to_sorted_tuples
from tremorline import sql
from tremorline.models import (
    classifiers,
    rates,
    regions,
    significance,
    suspects,
    triggering,
)
from tremorline.schemas import SILVER_SCHEMA
from tremorline.seismicity.catalogue import located_events, located_events_sql
from tremorline.sources.dataset import read_silver


def scalar(statement: str, data_dir: str) -> float:
    return run_sql(statement, data_dir)[0][0].as_py()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    ranks = scores[has_label].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def to_unit_vectors(latitude: pd.Series, longitude: pd.Series) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def test_blast_classifier_meets_auc_threshold(spark, sample):
    scored_pdf = classifiers.blast_classifier(spark, sample).toArrow().to_pandas()
    assert area_under_curve(scored_pdf["is_blast"], scored_pdf["blast_score"]) >= 0.9


def test_revision_risk_meets_auc_threshold(spark, sample):
    scored_pdf = classifiers.revision_risk(spark, sample).toArrow().to_pandas()
    assert area_under_curve(scored_pdf["was_revised"], scored_pdf["risk"]) >= 0.75


def test_classifiers_score_every_holdout_row(spark, awkward):
    blast_scores = [
        score
        for (score,) in to_sorted_tuples(
            classifiers.blast_classifier(spark, awkward), "blast_score"
        )
    ]
    risk_scores = [
        risk
        for (risk,) in to_sorted_tuples(
            classifiers.revision_risk(spark, awkward), "risk"
        )
    ]
    holdout_ids_sql = f"""
        SELECT id FROM {sql.DELIVERIES} WHERE id IS NOT NULL AND time IS NOT NULL AND updated IS NOT NULL
        GROUP BY id HAVING first(time ORDER BY updated, time) >= '2024-01-01'"""
    assert len(blast_scores) == scalar(
        f"SELECT count(*) FROM {sql.DELIVERIES} WHERE time >= '2024-01-01'", awkward
    )
    assert len(risk_scores) == run_sql(holdout_ids_sql, awkward).num_rows
    assert all(0 <= score <= 1 for score in blast_scores + risk_scores)


def test_significance_model_outperforms_mean_baseline(spark, sample):
    train_mean = scalar(
        f"SELECT avg(sig) FROM {sql.DELIVERIES} WHERE mag IS NOT NULL AND time < '2024-01-01'",
        sample,
    )
    scored_pdf = significance.significance_model(spark, sample).toArrow().to_pandas()
    assert (scored_pdf["predicted_sig"] - scored_pdf["sig"]).abs().mean() <= 0.15 * (
        scored_pdf["sig"] - train_mean
    ).abs().mean()


def test_significance_model_scores_every_non_training_row(spark, awkward):
    scoring_filter = (
        "mag IS NOT NULL AND (sig IS NULL OR time IS NULL OR time >= '2024-01-01')"
    )
    scored_pdf = significance.significance_model(spark, awkward).toArrow().to_pandas()
    assert len(scored_pdf) == scalar(
        f"SELECT count(*) FROM {sql.DELIVERIES} WHERE {scoring_filter}", awkward
    )
    assert np.isfinite(scored_pdf["predicted_sig"]).all()


def test_forecast_is_no_worse_than_mean_baseline(spark, sample):
    forecast_pdf = rates.area_rate_forecast(spark, sample).toArrow().to_pandas()
    errors = (
        forecast_pdf[["forecast_count", "baseline_count"]]
        .sub(forecast_pdf["actual_count"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_count"] <= errors["baseline_count"]
    assert (forecast_pdf["forecast_count"] >= 0).all()


def test_forecast_reports_actual_and_baseline_counts(spark, data_dir):
    expected = run_sql(
        f"""SELECT {sql.grid_cell(10)}, month::DATE, count(*) FILTER (date_trunc('month', time) = month),
                   count(*) FILTER (time >= '2021-07-01' AND time < '2024-01-01') / 30 AS baseline
            FROM stored_events, range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS months(month)
            WHERE {sql.VALID_COORDINATES} GROUP BY cell_lat, cell_lon, month HAVING baseline > 0""",
        data_dir,
    )
    actual_df = rates.area_rate_forecast(spark, data_dir).drop("forecast_count")
    assert to_sorted_tuples(actual_df) == sorted(zip(*expected.to_pydict().values()))


def test_forecast_has_no_future_data_leakage(spark, sample):
    events_df = read_silver(spark, sample)
    full_data_forecast_df = rates.forecast_rates(events_df, date(2024, 1, 1))
    train_only_forecast_df = rates.forecast_rates(
        events_df.where("year(time) < 2024"), date(2024, 1, 1)
    )
    assert to_sorted_tuples(
        full_data_forecast_df.drop("actual_count")
    ) == to_sorted_tuples(train_only_forecast_df.drop("actual_count"))


def test_region_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    events_pdf = run_sql(
        f"SELECT latitude, longitude FROM stored_events WHERE {sql.VALID_COORDINATES}",
        data_dir,
    ).to_pandas()
    clusters = to_sorted_tuples(regions.epicentre_regions(spark, data_dir))
    region_ids, latitudes, longitudes, row_counts = zip(*clusters)
    points = to_unit_vectors(events_pdf["latitude"], events_pdf["longitude"])
    centroids = to_unit_vectors(latitudes, longitudes)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    cost = squared_distances.min(axis=1).mean()
    cluster_sums = np.array(
        [points[assignments == index].sum(axis=0) for index in range(len(centroids))]
    )
    updated_centroids = cluster_sums / np.linalg.norm(
        cluster_sums, axis=1, keepdims=True
    )

    assert region_ids == tuple(
        range(1, min(32, len(np.unique(points.round(12), axis=0))) + 1)
    )
    assert sorted(clusters, key=lambda row: row[1:3]) == clusters
    assert row_counts == tuple(np.bincount(assignments))
    assert cost <= 0.025
    assert ((points - updated_centroids[assignments]) ** 2).sum(
        axis=1
    ).mean() >= 0.98 * cost - 1e-24
    assert (
        to_sorted_tuples(
            regions.fit_regions(read_silver(spark, data_dir).repartition(3))
        )
        == clusters
    )


def test_anomalies_are_scored_relative_to_their_network(spark):
    rng, noon = Random(2), datetime(2024, 1, 1, 12)

    def make_solution(event_id: str, net: str, mag: float, depth: float) -> dict:
        measurements = {
            "mag": rng.gauss(mag, 0.2),
            "elevation": depth * rng.uniform(0.8, 1.2),
            "latitude": 5.0,
        }
        return {
            "id": event_id,
            "net": net,
            "time": noon,
            "updated": noon,
            "longitude": 5.0,
            **measurements,
        }

    rows = [make_solution(f"local{index}", "local", 1, 5) for index in range(200)]
    rows += [make_solution(f"world{index}", "world", 6, 400) for index in range(200)]
    rows += [
        make_solution("too strong", "local", 6, 5),
        make_solution("too shallow", "world", 6, 5),
        {"id": "bare"},
    ]
    deliveries_df = make_df(
        spark, f"{SILVER_SCHEMA}, net string, nst bigint, rms double, gap double", rows
    )
    ranked_df = suspects.rank_anomalous_solutions(deliveries_df, per_network=1).where(
        "score > 0"
    )
    assert to_sorted_tuples(ranked_df, "net", "id", "reason") == [
        ("local", "too strong", "magnitude"),
        ("world", "too shallow", "depth"),
    ]


def test_anomalies_are_ranked_within_each_network(spark, data_dir):
    ranked_pdf = (
        suspects.suspect_solution_ranking(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )
    assert ranked_pdf["id"].is_unique and np.isfinite(ranked_pdf["score"]).all()
    for _, network_pdf in ranked_pdf.groupby("net", dropna=False):
        assert list(network_pdf["position"]) == list(range(1, len(network_pdf) + 1))
        assert network_pdf["score"].is_monotonic_decreasing


def test_triggering_model_recovers_a_known_cascade(spark):
    rng, rows = Random(3), []
    for index in range(1500):
        time = datetime(2021, 1, 1) + timedelta(days=rng.uniform(0, 1000))
        location = {
            "latitude": 0.25 + 5 * rng.randrange(5),
            "longitude": 0.25 + 5 * rng.randrange(5),
        }
        is_mainshock = index % 25 == 0
        rows.append(
            {
                "id": f"background {index}",
                "time": time,
                "mag": 6.5 if is_mainshock else 2.0,
                **location,
            }
        )
        for child_index in range(12 * is_mainshock):
            child_time = time + timedelta(hours=0.05 + rng.expovariate(1 / 3))
            rows.append(
                {
                    "id": f"triggered {index} {child_index}",
                    "time": child_time,
                    "mag": 2.0,
                    **location,
                }
            )
    fitted_df = triggering.fit_triggering(make_df(spark, SILVER_SCHEMA, rows))
    probability_by_origin = dict(
        to_sorted_tuples(
            fitted_df.groupBy(substring_index("id", " ", 1)).avg(
                "triggered_probability"
            )
        )
    )
    offspring_by_mag = dict(
        to_sorted_tuples(fitted_df.groupBy("mag").avg("expected_offspring"))
    )
    assert probability_by_origin == {
        "background": pytest.approx(0, abs=0.1),
        "triggered": pytest.approx(1, abs=0.1),
    }
    assert offspring_by_mag == {
        2.0: pytest.approx(0, abs=0.1),
        6.5: pytest.approx(12, rel=0.15),
    }


def test_events_within_same_minute_can_trigger_each_other(spark):
    times = [
        datetime(2021, 1, 1) + timedelta(days=40 * (index // 6), seconds=index % 6)
        for index in range(60)
    ]
    rows = [
        {"id": str(time), "time": time, "mag": 2.0, "latitude": 1.0, "longitude": 1.0}
        for time in times
    ]
    fitted_df = triggering.fit_triggering(make_df(spark, SILVER_SCHEMA, rows))
    assert fitted_df.agg(F.min("triggered_probability")).first()[0] > 0.5


def test_fit_raises_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not settled"):
        classifiers.blast_classifier(spark, sample)
    with pytest.raises(RuntimeError, match="not settled"):
        triggering.fit_triggering(
            located_events(read_silver(spark, sample)), max_passes=1
        )


def test_triggering_model_scores_every_event(spark, data_dir):
    fitted_pdf = triggering.triggering_model_fit(spark, data_dir).toArrow().to_pandas()
    assert sorted(fitted_pdf["id"]) == sorted(
        run_sql(f"SELECT id FROM {located_events_sql()}", data_dir)["id"].to_pylist()
    )
    assert fitted_pdf["background_probability"].between(0, 1).all()
    assert np.allclose(
        fitted_pdf["background_probability"] + fitted_pdf["triggered_probability"], 1
    )
