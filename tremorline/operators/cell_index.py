"""Executor-side spatial index for the broadcast place lookup: exact, vectorised nearest-neighbour search."""

import numpy as np

# Split a cell while its candidate count exceeds the requested neighbour count by more than this.
_MAX_EXTRA_CANDIDATES = 12
_MAX_DEPTH = 24
# Points with a coordinate beyond 2**_MAX_EXPONENT fall back to a brute-force search.
_MAX_EXPONENT = 30
_MAX_PAIRS_PER_BATCH = 1 << 21
_ROUNDING_MARGIN = 1e-12


class CellIndex:
    """Tree of cells, each storing the candidates for the ``count`` nearest sites of any point inside it.

    A cell is built lazily from its parent's candidates when a point first falls into it, so the index covers
    only the queried areas. Coordinate arrays have one row per axis and one column per point.
    """

    def __init__(self, sites: np.ndarray, count: int):
        num_axes, num_sites = sites.shape
        self._sites = sites
        self._count = min(count, num_sites)
        self._fan_out = 1 << num_axes
        self._extent = max(np.abs(sites).max(), 0.5)
        # Root cell n is centred on the origin with half-width 2^n and has every site as a candidate.
        self._reach = 2.0 ** np.arange(_MAX_EXPONENT + 1)
        self._centre = np.zeros((num_axes, len(self._reach)))
        # A cell's candidates are the slice of ``_listed`` given by its start offset and size.
        self._start, self._size = np.zeros(len(self._reach), dtype=int), np.full(
            len(self._reach), num_sites
        )
        self._listed = np.arange(num_sites)
        # Child pointers, one slot per child of each cell; 0 until the child is built.
        self._child = np.zeros(len(self._reach) * self._fan_out, dtype=int)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of each point's nearest sites, breaking ties by index."""
        cells = self._locate(points)
        split_idx = (
            np.flatnonzero(np.diff(self._size[cells].cumsum() // _MAX_PAIRS_PER_BATCH))
            + 1
        )
        indices, distances = [], []
        for batch_points, batch_cells in zip(
            np.split(points, split_idx, axis=1), np.split(cells, split_idx)
        ):
            sites, sq_dists, nearest_idx = self._rank(batch_points, batch_cells)
            indices.append(sites[nearest_idx])
            distances.append(sq_dists[nearest_idx])
        return np.concatenate(indices), np.concatenate(distances)

    def _locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell for each point, building missing cells on demand."""
        exponents = np.frexp(np.abs(points).max(axis=0, initial=self._extent))[1]
        cells = np.minimum(exponents, _MAX_EXPONENT).astype(int)
        active_idx = np.flatnonzero(exponents <= _MAX_EXPONENT)
        for _ in range(_MAX_DEPTH):
            active_idx = active_idx[
                self._size[cells[active_idx]] > self._count + _MAX_EXTRA_CANDIDATES
            ]
            if not active_idx.size:
                break
            slots = parents = cells[active_idx]
            for values, centre in zip(points, self._centre):
                slots = 2 * slots + (values[active_idx] >= centre[parents])
            if (missing := slots[self._child[slots] == 0]).size:
                self._add_cells(np.unique(missing))
            cells[active_idx] = self._child[slots]
        return cells

    def _rank(
        self, points: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of candidate sites and squared distances, and each point's top-k indices into them."""
        sizes = self._size[cells]
        offsets = sizes.cumsum() - sizes
        sites = self._listed[
            np.arange(sizes.sum()) + (self._start[cells] - offsets).repeat(sizes)
        ]
        with np.errstate(over="ignore"):
            sq_dists = sum(
                (values.repeat(sizes) - axis[sites]) ** 2
                for values, axis in zip(points, self._sites)
            )
        nearest_idx = np.empty((len(cells), self._count), dtype=int)
        remaining = sq_dists.copy()
        for rank in range(self._count):
            min_idx = np.flatnonzero(
                remaining == np.fmin.reduceat(remaining, offsets).repeat(sizes)
            )
            nearest_idx[:, rank] = min_idx[min_idx.searchsorted(offsets)]
            remaining[nearest_idx[:, rank]] = np.nan
        return sites, sq_dists, nearest_idx

    def _add_cells(self, slots: np.ndarray) -> None:
        """Build child cells, pruning sites that are farther than the centre's nearest sites throughout the cell."""
        parents = slots // self._fan_out
        half_width = self._reach[parents] / 2
        sizes = self._size[parents]
        upper_half = slots >> np.arange(len(self._sites))[::-1, None] & 1
        centre = self._centre[:, parents] + (2 * upper_half - 1) * half_width
        sites, sq_dists, nearest_idx = self._rank(centre, parents)
        width = (2 * half_width).repeat(sizes)
        lower_bound = sq_dists - _ROUNDING_MARGIN * (sq_dists + width * width)
        keep_mask = False
        # Within the cell, the squared-distance gap between a site and a neighbour shrinks by at most ``width * l1_dist``.
        for neighbour_idx in nearest_idx.T:
            l1_dist = sum(
                np.abs(axis[sites] - axis[sites[neighbour_idx]].repeat(sizes))
                for axis in self._sites
            )
            keep_mask |= lower_bound - width * l1_dist <= sq_dists[
                neighbour_idx
            ].repeat(sizes)
        counts = np.add.reduceat(keep_mask, sizes.cumsum() - sizes)

        self._child[slots] = len(self._reach) + np.arange(len(slots))
        self._child = np.pad(self._child, (0, len(slots) * self._fan_out))
        self._start = np.append(
            self._start, len(self._listed) + counts.cumsum() - counts
        )
        self._size, self._listed = np.append(self._size, counts), np.append(
            self._listed, sites[keep_mask]
        )
        self._reach, self._centre = np.append(self._reach, half_width), np.append(
            self._centre, centre, axis=1
        )
