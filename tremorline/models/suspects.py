"""Detect solutions that are outliers within their network, for analyst review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asinh,
    col,
    desc,
    greatest,
    hypot,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tremorline.functions.geometry import unit_vector
from tremorline.functions.instants import epoch_micros
from tremorline.operators.dedupe import dedupe_events, keep_top_n_per_key
from tremorline.scratch import materialize
from tremorline.sources.dataset import read_deliveries

_SOLUTION_COLUMNS = (
    "updated",
    "time",
    "mag",
    "latitude",
    "longitude",
    "elevation",
    "nst",
    "rms",
    "gap",
    "net",
)
# The 5th and 95th percentiles of a normal distribution lie this many standard deviations from its median.
_Z_SCORE_P95 = 1.645


def _anomaly_features() -> list[tuple[str, Column, float]]:
    """Return a (reason label, value expression, minimum scale) tuple for each feature."""
    update_lag_hours = (
        epoch_micros(col("updated")) - epoch_micros(col("time"))
    ) / 3.6e9
    return [
        ("magnitude", col("mag"), 0.3),
        ("depth", asinh("elevation"), 0.3),
        ("stations", asinh("nst"), 0.2),
        ("residual", col("rms"), 0.05),
        ("gap", col("gap"), 10.0),
        ("update_time", asinh(update_lag_hours), 0.5),
        *(("position", axis, 0.05) for axis in unit_vector()),
    ]


def rank_anomalous_solutions(deliveries: DataFrame, per_network: int = 20) -> DataFrame:
    """Return each network's most anomalous current solutions, with ``score`` and the top contributing ``reason``.

    A network's profile holds each feature's median and its lower and upper spread, which are robust to
    outliers. The score is the L2 norm of the resulting z-scores; a missing value contributes 0.
    """
    features = {
        f"measure_{index}": feature for index, feature in enumerate(_anomaly_features())
    }
    feature_cols = [value.alias(name) for name, (_, value, _) in features.items()]
    solutions = materialize(
        dedupe_events(deliveries, _SOLUTION_COLUMNS).select(
            "net", "id", "time", "mag", *feature_cols
        )
    )
    percentiles = [
        percentile_approx(name, [0.05, 0.5, 0.95], 1000).alias(f"usual_{name}")
        for name in features
    ]
    profiles = materialize(
        solutions.groupBy(col("net").alias("profiled")).agg(*percentiles)
    )

    deviations = []
    for name, (reason, _, min_scale) in features.items():
        value, (p05, median, p95) = col(name), (
            col(f"usual_{name}")[index] for index in range(3)
        )
        scale = (
            when(value < median, median - p05).otherwise(p95 - median) / _Z_SCORE_P95
        )
        z_score = zeroifnull(F.abs(value - median) / greatest(scale, lit(min_scale)))
        deviations.append(struct(z_score.alias("size"), lit(reason).alias("reason")))
    joined_df = solutions.join(profiles, col("net").eqNullSafe(col("profiled")))
    scored_df = joined_df.withColumn("deviations", array(*deviations)).select(
        "net",
        "id",
        "time",
        "mag",
        aggregate("deviations.size", lit(0.0), lambda acc, x: hypot(acc, x)).alias(
            "score"
        ),
        array_max("deviations")["reason"].alias("reason"),
    )
    ranked_df = keep_top_n_per_key(
        scored_df, ["net"], [desc("score"), "id"], per_network
    )
    return ranked_df.select("net", "position", *scored_df.columns[1:])


def suspect_solution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most anomalous solutions per network."""
    return rank_anomalous_solutions(
        read_deliveries(
            spark, data_dir, "net", "properties.nst", "properties.rms", "properties.gap"
        )
    )
