"""Binary classifiers that predict whether an event is a blast and whether it will be revised."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    concat_ws,
    hour,
    lit,
    pmod,
    rint,
    struct,
    when,
)

from tremorline.functions.geometry import has_valid_coordinates
from tremorline.functions.instants import epoch_micros, timestamp_literal
from tremorline.scratch import materialize
from tremorline.settings import TRAINING_END
from tremorline.sources.dataset import read_deliveries

# Human-caused event types.
BLAST_TYPES = ("quarry blast", "explosion")
# Training raises an error if it has not converged after this many iterations.
MAX_ITERATIONS = 2000


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: str,
    name: str,
) -> DataFrame:
    """Add the predicted probability of a boolean label, using logistic regression on categorical features.

    Features are one-hot encoded, with null as its own category. Identical examples are pre-aggregated into weighted
    rows, so training iterates over distinct combinations rather than all rows.
    """
    categories = array(
        *(
            concat_ws("=", lit(key), value.cast("string"))
            for key, value in features.items()
        )
    )
    counts_df = train_df.groupBy(
        categories.alias("traits"), col(label).cast("double").alias("label")
    ).count()
    examples_df = materialize(counts_df)
    positive_rate = examples_df.agg(
        F.sum(col("label") * col("count")) / F.sum("count")
    ).first()[0]
    if positive_rate in (None, 0, 1):
        return df.withColumn(name, lit(0.5 if positive_rate is None else positive_rate))
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=2**31 - 1
    ).fit(examples_df)
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, tol=1e-4
    )
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(encoder.transform(examples_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The model of {label} has not settled after {MAX_ITERATIONS} iterations."
        )
    scored_df = model.transform(encoder.transform(df.withColumn("traits", categories)))
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(name)
    )


def _bin_value(value: Column, bin_width: float) -> Column:
    return rint(value / bin_width) + 0.0


def score_blasts(events_df: DataFrame, training_end: date) -> DataFrame:
    """Predict ``blast_score`` for events on or after ``training_end``, using only silver columns as features.

    Blasts tend to be small and shallow, and to occur during working hours at the same few sites.
    """
    features = {
        "depth": _bin_value(asinh("elevation"), 0.5),
        "magnitude": _bin_value(col("mag"), 0.5),
        "solar_hour": _bin_value(
            pmod(hour("time") + col("longitude") / 15, lit(24)), 2
        ),
        "site": when(
            has_valid_coordinates(),
            struct(_bin_value(col("latitude"), 1), _bin_value(col("longitude"), 1)),
        ),
    }
    is_train = col("time") < timestamp_literal(training_end)
    train_df = events_df.filter(is_train & col("is_blast").isNotNull())
    return with_predicted_probability(
        events_df.filter(~is_train), train_df, features, "is_blast", "blast_score"
    )


def score_revision_risk(deliveries_df: DataFrame, training_end: date) -> DataFrame:
    """Predict the revision ``risk`` of events on or after ``training_end``, based on their first reported solution."""
    solution = struct("updated", "time", "delivered_at", "status", "mag", "gap")
    df = deliveries_df.dropna(subset=["id", "time", "updated"]).groupBy("id")
    df = df.agg(
        F.min(solution).alias("first"),
        (F.max("updated") > F.min("updated")).alias("was_revised"),
    )
    df = materialize(df.select("id", "was_revised", "first.*"))
    latency_hours = (epoch_micros(col("updated")) - epoch_micros(col("time"))) / 3.6e9
    features = {
        "status": col("status"),
        "magnitude": _bin_value(col("mag"), 1),
        "gap": _bin_value(col("gap"), 60),
        "time_taken": _bin_value(asinh(latency_hours), 1),
    }
    is_train = col("time") < timestamp_literal(training_end)
    return with_predicted_probability(
        df.filter(~is_train), df.filter(is_train), features, "was_revised", "risk"
    )


def blast_classifier(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the predicted blast probability and the feed's label for each record after the training period."""
    is_blast = col("properties.type").isin(*BLAST_TYPES).alias("is_blast")
    scored_df = score_blasts(
        read_deliveries(spark, data_dir, "delivered_at", is_blast), training_end
    )
    return scored_df.select("id", "delivered_at", "is_blast", "blast_score")


def revision_risk(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the revision risk and actual outcome of events after the training period, to prioritize refetching."""
    deliveries_df = read_deliveries(
        spark, data_dir, "delivered_at", "properties.status", "properties.gap"
    )
    return score_revision_risk(deliveries_df, training_end).select(
        "id", "was_revised", "risk"
    )
