"""Cluster event epicentres into regions using spherical k-means."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, floor, struct, when

from tremorline.functions.geometry import AXES, has_valid_coordinates, unit_vector
from tremorline.sources.dataset import read_silver

# The initial grid uses cubes of about 200 km, roughly 20,000 of which intersect the sphere.
_CUBES_PER_RADIUS = 32
_FINEST_CUBES_PER_RADIUS = 2**50
# Coordinates are summed in fixed point (multiples of 1 / _PRECISION), so sums are independent of row order.
_PRECISION = 2**50
# Initialization keeps the best of _NUM_RESTARTS runs; each centroid is the best of _DRAWS sampled candidates.
_NUM_RESTARTS = 4
_DRAWS = 6
_MAX_SQUARED_DISTANCE = 4.0
# Converged once another centroid update would reduce the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.01
# Squared centroid shifts below this threshold are rounding error from summation.
_SHIFT_TOLERANCE = 1e-28
_MAX_ITERATIONS = 100


def _aggregate_points(
    points: DataFrame, group_key: Column, *extra_aggs: Column
) -> pa.Table:
    """Return the point count and coordinate sums per group, sorted by group key."""
    sums = [
        (
            F.sum(floor(col(axis) * _PRECISION).cast("decimal(20, 0)"))
            / float(_PRECISION)
        )
        for axis in AXES
    ]
    sum_cols = [total.alias(axis) for axis, total in zip(AXES, sums)]
    totals = points.groupBy(group_key.alias("group")).agg(
        count("*").alias("rows"), *sum_cols, *extra_aggs
    )
    return totals.toArrow().sort_by("group")


def _to_vectors(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in AXES])


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 1e-9)


def _aggregate_by_cube(points: DataFrame, min_cubes: int) -> pa.Table:
    """Aggregate points by grid cube, increasing the resolution while fewer than ``min_cubes`` are occupied."""
    resolution = _CUBES_PER_RADIUS
    while True:
        cubes = _aggregate_points(
            points,
            struct(*(floor(col(axis) * resolution).alias(axis) for axis in AXES)),
        )
        if not 0 < cubes.num_rows < min_cubes or resolution >= _FINEST_CUBES_PER_RADIUS:
            return cubes
        resolution *= _CUBES_PER_RADIUS


def _initialize_centroids(cubes: pa.Table, num_clusters: int) -> np.ndarray:
    """Run weighted k-means++ over the cubes several times and return the lowest-cost centroids."""
    sums = _to_vectors(cubes)
    weights = cubes["rows"].to_numpy()
    unit_vectors = _normalize_vectors(sums, sums)
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(_NUM_RESTARTS):
        centroids = []
        min_sq_dists = np.full(len(unit_vectors), _MAX_SQUARED_DISTANCE)
        while len(centroids) < num_clusters and min_sq_dists.any():
            costs = weights * min_sq_dists
            candidates = unit_vectors[
                rng.choice(len(unit_vectors), size=_DRAWS, p=costs / costs.sum())
            ]
            candidate_sq_dists = np.minimum(
                min_sq_dists, ((unit_vectors - candidates[:, None]) ** 2).sum(axis=2)
            )
            best_idx = (candidate_sq_dists * weights).sum(axis=1).argmin()
            centroids = [*centroids, candidates[best_idx]]
            min_sq_dists = candidate_sq_dists[best_idx]
        runs.append(((weights * min_sq_dists).sum(), np.array(centroids)))
    return min(runs, key=lambda run: run[0])[1]


def _with_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``nearest`` struct with the nearest centroid's index (``number``) and squared distance (``cost``)."""

    @arrow_udf("struct<number: bigint, cost: double>")
    def find_nearest_centroid(*axes: pa.Array) -> pa.Array:
        costs = sum(
            (axis.to_numpy()[:, None] - values) ** 2
            for axis, values in zip(axes, centroids.T)
        )
        return pa.StructArray.from_arrays(
            [costs.argmin(axis=1), costs.min(axis=1)], ["number", "cost"]
        )

    return points.withColumn("nearest", find_nearest_centroid(*AXES))


def _compute_cluster_totals(points: DataFrame, centroids: np.ndarray) -> pa.Table:
    """Compute each cluster's point count, coordinate sums and cost in a single pass."""
    return _aggregate_points(
        _with_nearest_centroid(points, centroids),
        col("nearest.number"),
        F.sum("nearest.cost").alias("cost"),
    )


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        _with_nearest_centroid(points, centroids)
        .orderBy(desc("nearest.cost"), *AXES)
        .select(*AXES)
        .first()
    )


def _to_lat_lon(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, y, z = centroids.T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update centroids to their clusters' mean directions until convergence. Return centroids and cluster sizes."""
    for _ in range(_MAX_ITERATIONS):
        centroids = centroids[np.lexsort(_to_lat_lon(centroids)[::-1])]
        clusters = _compute_cluster_totals(points, centroids)
        if clusters.num_rows < len(centroids):
            empty_clusters = np.setdiff1d(
                np.arange(len(centroids)), clusters["group"].to_numpy()
            )
            centroids[empty_clusters[0]] = _find_farthest_point(points, centroids)
            continue
        sums = _to_vectors(clusters)
        new_centroids = _normalize_vectors(sums, centroids)
        sq_shifts = ((new_centroids - centroids) ** 2).sum(axis=1)
        cost_reduction = (np.linalg.norm(sums, axis=1) * sq_shifts).sum()
        if (
            cost_reduction <= _CONVERGENCE_TOLERANCE * clusters["cost"].to_numpy().sum()
            or sq_shifts.max() < _SHIFT_TOLERANCE
        ):
            return centroids, clusters["rows"].to_numpy()
        centroids = new_centroids
    raise RuntimeError(f"The regions did not settle within {_MAX_ITERATIONS} passes.")


def fit_regions(events: DataFrame, num_regions: int = 32) -> DataFrame:
    """Cluster events and return each region's centroid and row count, numbered from south to north.

    Centroids are initialized from coarse grid aggregates; each refinement iteration scans all rows.
    """
    longitude = when(F.abs("latitude") == 90, 0.0).when(col("longitude") == -180, 180.0)
    points = events.filter(has_valid_coordinates()).select(
        *unit_vector("latitude", longitude.otherwise(col("longitude")))
    )
    cubes = _aggregate_by_cube(points, num_regions)
    centroids = np.empty((0, len(AXES)))
    row_counts = np.empty(0, dtype=np.int64)
    if cubes.num_rows:
        centroids, row_counts = _refine_centroids(
            points, _initialize_centroids(cubes, num_regions)
        )
    columns = [
        np.arange(1, len(row_counts) + 1, dtype=np.int32),
        *_to_lat_lon(centroids),
        row_counts,
    ]
    names = ["region_no", "centre_latitude", "centre_longitude", "row_count"]
    return events.sparkSession.createDataFrame(pa.table(columns, names=names))


def epicentre_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the silver events into 32 regions, which group offshore events better than countries do."""
    return fit_regions(read_silver(spark, data_dir))
