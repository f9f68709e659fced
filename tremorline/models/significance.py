"""Estimate significance so that events delivered without it do not all have to be classified as High."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, least, lit, when

from tremorline.functions.instants import timestamp_literal
from tremorline.functions.severity import is_plausible_magnitude
from tremorline.settings import TRAINING_END
from tremorline.sources.dataset import read_deliveries

# One feature per cap on the felt report count lets the model learn where the effect saturates.
_FELT_CEILINGS = (100, 1000, 10_000)
_MAX_INTENSITY = 12


def _clamp(column: str, upper_bound: int) -> Column:
    return least(greatest(column, lit(0)), lit(upper_bound))


def _regression_features() -> list[Column]:
    """Return the features: magnitude, its square, an implausible-magnitude flag and ``felt * cdi`` terms."""
    magnitude = when(is_plausible_magnitude(), greatest("mag", lit(0.0))).otherwise(0.0)
    impact_terms = [
        _clamp("felt", ceiling) * _clamp("cdi", _MAX_INTENSITY)
        for ceiling in _FELT_CEILINGS
    ]
    return [
        magnitude,
        magnitude * magnitude,
        (~is_plausible_magnitude()).cast("double"),
        *impact_terms,
    ]


def fit_significance(training_df: DataFrame) -> Column:
    """Regress ``sig`` on ``mag``, ``felt`` and ``cdi``. Return the prediction expression, null for empty input."""
    if training_df.isEmpty():
        return lit(None).cast("double")
    features_df = training_df.select(
        array_to_vector(array(*_regression_features())).alias("features"), "sig"
    )
    model = LinearRegression(labelCol="sig", solver="normal", regParam=1e-3).fit(
        features_df
    )
    return sum(
        (
            float(weight) * term
            for weight, term in zip(model.coefficients, _regression_features())
        ),
        lit(model.intercept),
    )


def significance_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on labelled rows with an event time before ``training_end`` and predict significance for the rest."""
    deliveries = read_deliveries(
        spark, data_dir, "delivered_at", "properties.felt", "properties.cdi"
    ).dropna(subset="mag")
    is_training = (
        col("sig").isNotNull()
        & col("time").isNotNull()
        & (col("time") < timestamp_literal(training_end))
    )
    prediction = fit_significance(deliveries.filter(is_training))
    return deliveries.filter(~is_training).select(
        "id", "delivered_at", "mag", "sig", prediction.alias("predicted_sig")
    )
