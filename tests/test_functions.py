"""Edge-case tests for the column expressions. The malformed JSON is synthetic test data."""

import json
from datetime import datetime

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tests.support import make_df
from tremorline.functions import geojson, geometry, instants, severity


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    df = make_df(spark, f"value {data_type}", ({"value": value} for value in values))
    return [row[0] for row in df.select(expression).collect()]


def test_sig_class_has_inclusive_lower_bounds_and_maps_null_to_high(spark):
    classes = evaluate(
        spark, severity.sig_class("value"), "bigint", [-1, 99, 100, 499, 500, None]
    )
    assert classes == ["Low", "Low", "Moderate", "Moderate", "High", "High"]


def test_sig_class_accepts_custom_bounds_and_null_label(spark):
    classes = evaluate(
        spark,
        severity.sig_class("value", (10, 20), "Unknown"),
        "bigint",
        [9, 10, 20, None],
    )
    assert classes == ["Low", "Moderate", "High", "Unknown"]


def test_epoch_millis_conversion_is_exact_before_and_after_1970(spark):
    expected = {
        1704067207179: datetime(2024, 1, 1, 0, 0, 7, 179000),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        # Falls in a daylight saving time gap in the session time zone.
        1710037800000: datetime(2024, 3, 10, 2, 30),
    }
    timestamp = instants.from_epoch_millis("value")
    assert evaluate(spark, timestamp, "bigint", [*expected, None]) == [
        *expected.values(),
        None,
    ]
    assert evaluate(
        spark, instants.epoch_micros(timestamp), "bigint", list(expected)
    ) == [1000 * ms for ms in expected]


def test_floor_division_matches_python_beyond_double_precision(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 999]
    assert evaluate(
        spark, instants.floor_div(col("value"), 1000), "bigint", values
    ) == [n // 1000 for n in values]


def test_great_circle_distance_crosses_antimeridian(spark):
    origin, destination = (
        geometry.unit_vector(lit(0.0), longitude)
        for longitude in (lit(179.5), col("value"))
    )
    distances = evaluate(
        spark,
        geometry.great_circle_km(origin, destination),
        "double",
        [179.5, -179.5, -0.5],
    )
    assert distances == pytest.approx([0, 111.195, 20015.087], abs=1e-3)


def test_features_in_file_requires_valid_json_array(spark):
    invalid = [
        None,
        "",
        "null",
        "{}",
        '""',
        '[{"a": 1}',
        '[{"a": 1},]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[] x",
        "[],[]",
    ]
    invalid += ['[{"id":"a"}]],"x":[1', '[]],"values":[[{}]', "[{}],null]} x"]
    features = geojson.features_in_file(col("value"))
    assert evaluate(spark, features, "string", invalid) == [None] * len(invalid)
    assert evaluate(spark, features, "string", [" []\n", "[{}, {}]"]) == [
        [],
        ["{}", "{}"],
    ]


def test_features_in_body_requires_valid_json_object_with_features_array(spark):
    invalid = [
        '{"features": []',
        '{"features": {}}',
        '{"features": null}',
        '{"Features": []}',
        '[{"features": []}]',
    ]
    assert evaluate(
        spark, geojson.features_in_body(col("value")), "string", invalid
    ) == [None] * len(invalid)
    assert evaluate(
        spark,
        geojson.features_in_body(col("value")),
        "string",
        ['{"fault": 1, "features": []}'],
    ) == [[]]


def test_raw_feature_round_trips_as_single_json_line(spark):
    original = {
        "id": None,
        "new": {"list": [1, 2.5e-7, True, None]},
        "text": 'é\n"\U0001f30b"}',
        "big": 10**25,
    }
    files_df = make_df(
        spark, "content string", [{"content": json.dumps([original], indent=4)}]
    )
    features_df = files_df.select(
        posexplode(geojson.features_in_file(col("content"))).alias(
            "position", "feature"
        )
    )
    line = features_df.select(geojson.feature_to_json_line("position")).first()[0]
    assert "\n" not in line
    assert json.loads(line) == {"position": 0, "feature": original}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = json.dumps(
        {"properties": {"mag": "NaN", "sig": "7", "updated": "", "time": 5}, "id": "a"}
    )
    [parsed] = evaluate(spark, geojson.parse_feature("value"), "string", [text])
    props = parsed.properties
    assert (parsed.id, props.time, props.mag, props.sig, props.updated) == (
        "a",
        5,
        None,
        None,
        None,
    )
