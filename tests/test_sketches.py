"""Tests that approximate queries stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.support import run_sql, to_sorted_tuples
from tremorline import sql
from tremorline.sketches import counts, points


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        """SELECT net, period, count(*), count(DISTINCT id)
           FROM (SELECT *, unnest([strftime(delivered_at, '%Y-%m'), strftime(delivered_at, '%Y'), 'all']) AS period
                 FROM feed_features WHERE id IS NOT NULL) GROUP BY ALL""",
        data_dir,
    )
    expected = {
        (net, period): (row_count, pytest.approx(distinct_count, rel=0.05, abs=1))
        for net, period, row_count, distinct_count in zip(*exact.to_pydict().values())
    }
    assert {
        row[:2]: row[2:]
        for row in to_sorted_tuples(counts.approx_distinct_events(spark, data_dir))
    } == expected


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = run_sql(
        f"""SELECT country_code, measure, list_sort(list(value))
            FROM (UNPIVOT {sql.STORED_GOLD} ON mag, elevation, sig::DOUBLE INTO NAME measure VALUE value)
            GROUP BY ALL""",
        data_dir,
    )
    sorted_values = {
        (country, measure): values
        for country, measure, values in zip(*exact.to_pydict().values())
    }
    estimates = to_sorted_tuples(counts.approx_country_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(sorted_values, 6)
    for country, measure, percentile, count, estimate in estimates:
        values = np.array(sorted_values[country, measure])
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= count / 100 + 1


def test_approx_nearest_place_distance_error_is_within_a_tenth_of_a_degree(
    spark, data_dir
):
    exact_pdf = run_sql(
        f"""SELECT DISTINCT latitude, longitude, sqrt(distance) AS shortest
            FROM {sql.with_nearest_place(sql.DELIVERIES)} WHERE distance IS NOT NULL""",
        data_dir,
    ).to_pandas()
    places_pdf = run_sql(
        "SELECT place_id, cc, latitude AS north, longitude AS east FROM places",
        data_dir,
    ).to_pandas()
    approx_pdf = points.approx_nearest_place(spark, data_dir).toArrow().to_pandas()
    joined_pdf = approx_pdf.merge(exact_pdf, validate="one_to_one").merge(places_pdf)
    assert len(approx_pdf) == len(exact_pdf) == len(joined_pdf)
    assert (joined_pdf["country_code"] == joined_pdf["cc"]).all()
    distance = np.hypot(
        joined_pdf["latitude"] - joined_pdf["north"],
        joined_pdf["longitude"] - joined_pdf["east"],
    )
    assert (distance <= joined_pdf["shortest"] + 0.1).all()


def test_sample_covers_every_stratum_without_id_bias(spark, data_dir):
    events_sql = sql.latest(
        "stored_events",
        ("updated", "sig", "latitude", "longitude"),
        sql.VALID_COORDINATES,
    )
    strata_pdf = run_sql(
        f"""SELECT *, count(*) OVER stratum AS size, row_number() OVER (stratum ORDER BY id) AS rank
            FROM (SELECT {sql.grid_cell(10)}, {sql.sig_class()} AS sig_class, id, latitude, longitude FROM {events_sql})
            WINDOW stratum AS (PARTITION BY cell_lat, cell_lon, sig_class)""",
        data_dir,
    ).to_pandas()
    sample_df = points.map_point_sample(spark, data_dir)
    sample_pdf = sample_df.toArrow().to_pandas().merge(strata_pdf)
    expected_ranks_pdf = strata_pdf.loc[
        strata_pdf["rank"] <= 20, ["cell_lat", "cell_lon", "sig_class", "rank"]
    ]
    assert to_sorted_tuples(
        sample_df, "cell_lat", "cell_lon", "sig_class", "pick_no"
    ) == sorted(expected_ranks_pdf.itertuples(False, None))
    assert sample_pdf["id"].nunique() == len(expected_ranks_pdf)
    assert np.allclose(
        sample_pdf["weight"], sample_pdf["size"] / sample_pdf["size"].clip(upper=20)
    )
    downsampled_pdf = sample_pdf[sample_pdf["size"] > 20]
    lower_half_count = (downsampled_pdf["rank"] <= downsampled_pdf["size"] / 2).sum()
    assert (
        abs(lower_half_count - len(downsampled_pdf) / 2)
        <= 0.03 * len(downsampled_pdf) + 2 * len(downsampled_pdf) ** 0.5
    )
    assert to_sorted_tuples(sample_df) == to_sorted_tuples(
        points.map_point_sample(spark, data_dir)
    )
