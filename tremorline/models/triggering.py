"""Self-exciting point process model that separates background events from triggered events.

The expected event count per half-degree cell and minute is the cell's background rate plus one
contribution from every event in the preceding 30 days in the same or an adjacent cell. Each contribution
depends on the earlier event's magnitude class, whether it is in the same cell, and its time lag bin.
All parameters are fitted non-parametrically by expectation maximisation (EM), following Marsan and
Lengliné, "Extending earthquakes' reach through cascading", 2008.

The model only needs the number of preceding events in each category. These counts come from cumulative
sums, which avoids a pairwise self-join. Time is bucketed by minute, and every other event in the same minute
counts as half a precursor, since it is equally likely to have occurred before or after.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from tremorline.functions.geometry import (
    HALF_DEGREE_CELLS,
    half_degree_cell,
    half_degree_cell_id,
)
from tremorline.functions.instants import epoch_micros, floor_div
from tremorline.scratch import materialize
from tremorline.seismicity.catalogue import located_events
from tremorline.sources.dataset import read_silver

# Bin edges for the magnitude classes (lower bound inclusive) and for the time lags in minutes.
MAGNITUDE_EDGES = (3.0, 4.5, 6.0)
DELAY_EDGES = (0, 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60)
# Number of cells an event affects in each ring: its own cell, then the adjacent cells.
_RING_CELLS = (1, 8)
_KERNEL_SHAPE = (len(MAGNITUDE_EDGES) + 1, len(_RING_CELLS), len(DELAY_EDGES) - 1)


@dataclass(frozen=True)
class TriggeringModel:
    """Event rates per cell and minute: ``background`` by cell, ``kernel`` by magnitude class, ring and lag bin."""

    background: np.ndarray
    kernel: np.ndarray

    def expected_offspring(self) -> np.ndarray:
        """Return the expected number of events directly triggered by one event of each magnitude class."""
        return np.einsum(
            "mrd,r,d->m", self.kernel, _RING_CELLS, np.diff([-0.5, *DELAY_EDGES[1:]])
        )

    def rates(self, cells: np.ndarray, precursors: np.ndarray) -> np.ndarray:
        """Return the total event rate for each cell, given its precursor counts."""
        return self.background[cells] + np.einsum(
            "ek,k->e", precursors, self.kernel.ravel()
        )


def _as_matrix(precursors: pa.Array) -> np.ndarray:
    return precursors.flatten().to_numpy().reshape(-1, np.prod(_KERNEL_SHAPE))


def _count_precursors_by_lag(events: DataFrame) -> DataFrame:
    """For each non-empty cell and minute, count its ``events`` and its ``precursors`` per kernel entry."""
    neighbourhood = [
        struct(
            half_degree_cell_id(east, north).alias("cell"),
            lit(max(abs(east), abs(north))).alias("ring"),
        )
        for east, north in product((-1, 0, 1), repeat=2)
    ]
    exploded_df = events.select("minute", "size", inline(array(*neighbourhood)))
    categories = {
        f"size_{mag_class}_ring_{ring}": (col("size") == mag_class)
        & (col("ring") == ring)
        for mag_class, ring in np.ndindex(_KERNEL_SHAPE[:2])
    }
    minute_counts = exploded_df.groupBy("cell", "minute").agg(
        count_if(col("ring") == 0).alias("events"),
        *(count_if(condition).alias(name) for name, condition in categories.items()),
    )
    # Pre-aggregation limits skew in the window: even a hot cell has at most one row per minute.
    cell_window = Window.partitionBy("cell").orderBy("minute")
    frames = [
        cell_window.rangeBetween(Window.unboundedPreceding, -edge - 1)
        for edge in DELAY_EDGES
    ]
    cumulative_counts = [
        [zeroifnull(F.sum(name).over(frame)) for frame in frames] for name in categories
    ]
    for totals, name in zip(cumulative_counts, categories):
        concurrent_count = (
            col(name) * (1 - try_divide(lit(1), "events"))
            if name.endswith("ring_0")
            else col(name)
        )
        totals[0] += concurrent_count / 2
    bin_counts = [
        later - earlier
        for totals in cumulative_counts
        for later, earlier in pairwise(totals)
    ]
    return minute_counts.select(
        "cell", "minute", "events", array(*bin_counts).alias("precursors")
    ).filter(col("events") > 0)


def _expectation_step(
    model: TriggeringModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected counts by attributing each event to parameters in proportion to their rate contributions."""
    expected_counts = np.zeros(HALF_DEGREE_CELLS + model.kernel.size)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        precursors = _as_matrix(batch["precursors"])
        weights = batch["events"].to_numpy() / model.rates(cells, precursors)
        np.add.at(expected_counts, cells, weights * model.background[cells])
        expected_counts[HALF_DEGREE_CELLS:] += (
            np.einsum("e,ek->k", weights, precursors) * model.kernel.ravel()
        )
    nonzero_idx = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        [nonzero_idx, expected_counts[nonzero_idx]], names=["parameter", "share"]
    )


def _compute_parameter_exposure(
    events: DataFrame, first_minute: int, last_minute: int
) -> np.ndarray:
    """Return each parameter's exposure: the cell-minutes it applies to within the observation period."""
    remaining = last_minute - col("minute")
    durations = [
        F.sum(greatest(least(remaining, lit(end)) - start, lit(0)))
        for start, end in pairwise(DELAY_EDGES)
    ]
    durations[0] += count("*") / 2
    kernel_exposure = np.zeros(_KERNEL_SHAPE)
    for mag_class, *minutes in events.groupBy("size").agg(*durations).collect():
        kernel_exposure[mag_class] = np.outer(_RING_CELLS, minutes)
    return np.concatenate(
        [
            np.full(HALF_DEGREE_CELLS, last_minute - first_minute + 1),
            np.maximum(kernel_exposure, 1),
        ],
        axis=None,
    )


def _fit_model(
    events: DataFrame, minute_counts: DataFrame, max_passes: int, tolerance: float
) -> TriggeringModel:
    num_events, first_minute, last_minute = events.agg(
        count("*"), F.min("minute"), F.max("minute")
    ).first()
    exposure = _compute_parameter_exposure(events, first_minute or 0, last_minute or 0)

    def maximization_step(expected_counts: np.ndarray) -> TriggeringModel:
        background, kernel = np.split(expected_counts / exposure, [HALF_DEGREE_CELLS])
        return TriggeringModel(background, kernel.reshape(_KERNEL_SHAPE))

    expected_counts = np.ones_like(exposure)
    expected_counts[HALF_DEGREE_CELLS:] = 0.1 * num_events / np.prod(_KERNEL_SHAPE)
    for _ in range(max_passes):
        e_step = partial(_expectation_step, maximization_step(expected_counts))
        partial_counts = minute_counts.drop("minute").mapInArrow(
            e_step, "parameter bigint, share double"
        )
        parameters, sums = (
            partial_counts.groupBy("parameter").sum("share").toArrow().columns
        )
        prev_counts, expected_counts = expected_counts, np.bincount(
            parameters.to_numpy(), sums.to_numpy(), minlength=len(expected_counts)
        )
        if np.abs(expected_counts - prev_counts).sum() <= tolerance * num_events:
            return maximization_step(expected_counts)
    raise RuntimeError(
        f"The triggering model has not settled after {max_passes} passes."
    )


def fit_triggering(
    events: DataFrame, max_passes: int = 1000, tolerance: float = 0.005
) -> DataFrame:
    """Fit the model and return each event's background and triggered probabilities and expected offspring count.

    EM converges when an iteration reassigns at most a ``tolerance`` fraction of all events. Raises
    ``RuntimeError`` if it has not converged after ``max_passes`` iterations.
    """
    mag_class = sum((col("mag") >= edge).cast("int") for edge in MAGNITUDE_EDGES).alias(
        "size"
    )
    minute = floor_div(epoch_micros(col("time")), 60_000_000).alias("minute")
    events = materialize(
        events.select("id", "time", "mag", mag_class, minute, *half_degree_cell())
    )
    minute_counts = materialize(_count_precursors_by_lag(events))
    model = _fit_model(events, minute_counts, max_passes, tolerance)

    @arrow_udf("double")
    def background_probability(cells: pa.Array, precursors: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(
            model.background[cells] / model.rates(cells, _as_matrix(precursors))
        )

    probabilities = minute_counts.select(
        "cell",
        "minute",
        background_probability("cell", "precursors").alias("background_probability"),
    )
    scored_df = events.withColumn("cell", half_degree_cell_id()).join(
        probabilities, ["cell", "minute"]
    )
    return scored_df.select(
        "id",
        "time",
        "mag",
        "background_probability",
        (1 - col("background_probability")).alias("triggered_probability"),
        lit(model.expected_offspring().tolist())[col("size")].alias(
            "expected_offspring"
        ),
    )


def triggering_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located silver events with their background and triggered probabilities."""
    return fit_triggering(located_events(read_silver(spark, data_dir)))
