"""Pivot-based upper bounds on inner products for the vectors in a single task.

By the triangle inequality, the largest difference between two vectors' distances to the pivots is a lower bound on
the distance between them. Combined with their norms, that gives an upper bound on their inner product.
"""

from dataclasses import dataclass

import numpy as np

# Relative tolerance used to loosen the bounds, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-5
# The square of the largest score that fits in 64 bits.
MAX_SQUARED_NORM = 2.0**126 * (1 - _ROUNDING_TOLERANCE)
# Below this product of squared norms, a score's partial sums fit in 24 bits, so the faster float32 path is exact.
_MAX_FLOAT_SQUARED_NORM = 2.0**48
# Sentinel threshold that every score meets.
NO_THRESHOLD = -(1 << 63)
_FIRST_STEP = 64


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the vector-by-pivot distance matrix. Pivots are zero-padded to the vectors' dimension."""
    padded = np.pad(
        pivots.astype(float), [(0, 0), (0, vectors.shape[1] - pivots.shape[1])]
    )
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded]
    ).astype(np.float32)


def select_farthest_pivots(vectors: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` vectors by farthest-first traversal. Return the origin for empty input."""
    selected = []
    min_distances = np.full(len(vectors), np.inf)
    while len(selected) < max_pivots and min_distances.max(initial=0) > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(vectors, vectors[selected[-1:]])[:, 0]
        )
    return vectors[selected] if selected else np.zeros((1, 0), vectors.dtype)


def _score_bounds(
    sq_norm_sums: np.ndarray, min_dist: np.ndarray, max_pivot_dist: np.ndarray
) -> np.ndarray:
    """Compute score upper bounds from summed squared norms, distance lower bounds and the max pivot distance used."""
    return (
        sq_norm_sums * (1 + _ROUNDING_TOLERANCE)
        - np.square(
            np.maximum(min_dist - _ROUNDING_TOLERANCE * max_pivot_dist, 0),
            dtype=np.float64,
        )
    ) / 2


@dataclass(frozen=True)
class CellStats:
    """Statistics of the vectors nearest to each pivot, one row per pivot: count, max squared norm, distance ranges."""

    sizes: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def score_bounds(self, sq_norms: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and cell."""
        gaps = (
            np.maximum(low - distances, distances - high)
            for low, high in zip(self.low, self.high)
        )
        min_dist = np.column_stack([cell_gaps.max(axis=1) for cell_gaps in gaps])
        max_pivot_dist = np.maximum(
            distances.max(axis=1, keepdims=True), self.high.max(axis=1)
        )
        return _score_bounds(sq_norms[:, None] + self.squares, min_dist, max_pivot_dist)


class PivotTable:
    """A block of integer vectors with their ``pivot_distances``."""

    def __init__(self, vectors: np.ndarray, distances: np.ndarray) -> None:
        self.vectors = vectors
        self.by_pivot = distances.T.copy()
        self.farthest = distances.max()
        self.squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.floats, self.longest_square = (
            vectors.astype(np.float32),
            self.squares.max(),
        )

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        mask: np.ndarray,
        threshold: int = NO_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top k rows allowed by ``mask`` that meet ``threshold``, their scores and the scored row count.

        Ties are broken by lowest row index. ``distances`` holds the query's distance to each pivot.
        """
        query_sq_norm = np.square(query, dtype=np.float64).sum()
        gaps = self.by_pivot - distances[:, None]
        min_dist = np.abs(gaps, out=gaps).max(axis=0)
        bounds = _score_bounds(
            self.squares + query_sq_norm, min_dist, max(self.farthest, distances.max())
        )
        candidates = np.flatnonzero(
            mask
            & (bounds >= threshold)
            & (self.squares * query_sq_norm < MAX_SQUARED_NORM)
        )
        pending = candidates[np.argsort(-bounds[candidates])]
        vectors = (
            self.floats
            if self.longest_square * query_sq_norm < _MAX_FLOAT_SQUARED_NORM
            else self.vectors
        )
        query = query.astype(vectors.dtype)
        rows = scores = np.empty(0, np.int64)
        num_scored = 0
        while pending.size:
            # Double the batch size so that few calls are needed and at most half the work is wasted.
            batch = pending[: max(num_scored, _FIRST_STEP, k)]
            products = np.einsum("ij,j", vectors.take(batch, axis=0), query).astype(
                np.int64
            )
            rows = np.concatenate([rows, batch])
            scores = np.concatenate([scores, products])
            num_scored = num_scored + len(batch)
            pending = pending[len(batch) :]
            if len(rows) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            rows = rows[scores >= threshold]
            scores = scores[scores >= threshold]
            pending = pending[bounds[pending] >= threshold]
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k], num_scored
