"""Event severity classification and aggregate metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

# Significance below the first bound is Low, below the second Moderate, and otherwise High.
CLASS_BOUNDS = (100, 500)
HIGH_SIGNIFICANCE = CLASS_BOUNDS[1]
# Magnitudes outside this range are placeholders or errors.
MAGNITUDE_RANGE = (-2, 10)


def sig_class(
    sig_col: str = "sig",
    bounds: tuple[int, int] = CLASS_BOUNDS,
    null_label: str = "High",
) -> Column:
    """Classify significance as Low, Moderate or High. Null defaults to High so that reports do not filter it out."""
    significance = col(sig_col)
    return (
        when(significance.isNull(), null_label)
        .when(significance < bounds[0], "Low")
        .when(significance < bounds[1], "Moderate")
        .otherwise("High")
    )


def is_plausible_magnitude() -> Column:
    """Check that ``mag`` is within the range of real measurements."""
    return col("mag").between(*MAGNITUDE_RANGE)


def event_metrics() -> list[Column]:
    """Return the report's two aggregates: the count of non-null ids and the maximum magnitude."""
    return [count("id").alias("event_count"), F.max("mag").alias("max_mag")]


def rollup_event_metrics() -> list[Column]:
    """Return aggregates that roll up ``event_metrics`` computed at a finer grain."""
    return [
        coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
        F.max("max_mag").alias("max_mag"),
    ]
