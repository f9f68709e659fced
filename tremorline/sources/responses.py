"""Feed response parsing. A response is successful if its status is 200 and its body has a ``features`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, posexplode, when

from tremorline.functions.geojson import features_in_body, with_exact_numbers

HTTP_OK = 200
# Sort key for responses to the same request.
RESPONSE_ORDER = ("fetched_at", "response_id")


def _parse_ok_features(exact: bool = False) -> Column:
    features = (
        with_exact_numbers(features_in_body, col("body"))
        if exact
        else features_in_body(col("body"))
    )
    return when(col("status") == HTTP_OK, features)


def explode_features(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Explode ``body`` into one row per raw ``feature`` with its ``position``. Only successful responses produce rows.

    Decimal numbers are limited to double precision unless ``exact`` is set.
    """
    return responses.select(
        "*", posexplode(_parse_ok_features(exact)).alias("position", "feature")
    ).drop("body")


def build_fetch_report(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``outcome`` (ok, unreadable, failed or no_answer) and ``feature_count`` (null unless ok)."""
    outcome = (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != HTTP_OK, "failed")
        .when(col("feature_count").isNull(), "unreadable")
        .otherwise("ok")
    )
    with_counts = responses.withColumn(
        "feature_count", array_size(_parse_ok_features()).cast("bigint")
    )
    return with_counts.select(
        *responses.drop("body").columns, outcome.alias("outcome"), "feature_count"
    )
