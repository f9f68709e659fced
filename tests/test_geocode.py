"""Tests that nearest-place lookups are exact, whether the gazetteer is broadcast or joined."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_table, make_df, to_sorted_tuples
from tremorline.operators.cell_index import CellIndex
from tremorline.operators.geocode import GREAT_CIRCLE, PLANAR, Gazetteer
from tremorline.reports.places import find_nearest_towns
from tremorline.schemas import PLACES_SCHEMA, SILVER_SCHEMA
from tremorline.sources.dataset import read_silver, read_table

# Integer coordinates make ties likely, and the extreme values fall outside every index cell.
COORDINATES = (
    st.integers(-4, 4).map(float)
    | st.floats(-200, 200)
    | st.sampled_from([1e-9, -1e6, 1e12])
)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(2, 3), st.integers(1, 5))
def test_cell_index_matches_brute_force(data, num_dims, k):
    point_strategy = st.tuples(*[COORDINATES] * num_dims)
    sites = np.array(data.draw(st.lists(point_strategy, min_size=30, max_size=60))).T
    points = np.array(data.draw(st.lists(point_strategy, min_size=1, max_size=20))).T
    squared_dists = sum(
        (point_coords[:, None] - site_coords) ** 2
        for point_coords, site_coords in zip(points, sites)
    )
    nearest_indices, _ = CellIndex(sites, k).nearest(points)
    assert (
        nearest_indices == squared_dists.argsort(axis=1, kind="stable")[:, :k]
    ).all()


def test_breaks_ties_by_lowest_id_and_keeps_rows_without_coordinates(spark, gazetteer):
    latitudes = {"between": 0.0, "remote": -5000.0, "null": None, "nan": math.nan}
    points = spark.createDataFrame(
        [(*row, 10.0) for row in latitudes.items()],
        "id string, north double, east double",
    )
    expected = [("between", "NA"), ("nan", None), ("null", None), ("remote", "SO")]
    assert (
        to_sorted_tuples(
            gazetteer.with_country(points, "north", "east"), "id", "country_code"
        )
        == expected
    )
    join_gazetteer = Gazetteer(gazetteer.places, broadcast_places=1)
    assert (
        to_sorted_tuples(
            join_gazetteer.with_country(points, "north", "east"), "id", "country_code"
        )
        == expected
    )
    assert (
        gazetteer.with_country(points.filter("id = ''"), "north", "east").collect()
        == []
    )


def test_only_great_circle_metric_crosses_antimeridian(spark):
    longitudes = {"WE": 170.0, "EA": -179.9}
    rows = [
        dict(place_id=i, cc=cc, latitude=0.0, longitude=lon)
        for i, (cc, lon) in enumerate(longitudes.items())
    ]
    gazetteer = Gazetteer(make_df(spark, PLACES_SCHEMA, rows))
    point = make_df(spark, SILVER_SCHEMA, [{"latitude": 0.0, "longitude": 179.9}])
    assert to_sorted_tuples(
        gazetteer.reverse_geocode(point, PLANAR), "country_code"
    ) == [("WE",)]
    assert to_sorted_tuples(
        gazetteer.reverse_geocode(point, GREAT_CIRCLE), "country_code"
    ) == [("EA",)]


def test_empty_gazetteer_returns_null_country(spark):
    point = make_df(spark, SILVER_SCHEMA, [{"latitude": 0.0, "longitude": 0.0}])
    assert to_sorted_tuples(
        Gazetteer(make_df(spark, PLACES_SCHEMA, [])).with_country(point), "country_code"
    ) == [(None,)]


def test_join_fallback_matches_broadcast_lookup(spark, awkward):
    places = read_table(spark, awkward, "places")
    events = read_silver(spark, awkward)
    broadcast_gazetteer = Gazetteer(places)
    join_gazetteer = Gazetteer(places, broadcast_places=10)
    assert_same_table(
        find_nearest_towns(events, join_gazetteer).toArrow(),
        find_nearest_towns(events, broadcast_gazetteer).toArrow(),
    )
    assert_same_table(
        join_gazetteer.with_country(events).toArrow(),
        broadcast_gazetteer.with_country(events).toArrow(),
    )
