"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select an anchor hash for each sliding window of a text.

A window's anchor is the minimum hash of its n-grams. Identical windows have the same anchor regardless of position,
and adjacent windows usually share one, so a single row can represent a whole run of windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tremorline.llm.arrays import changes

MAX_WIDTH = 1 << 14
# Process windows in chunks that fit in the CPU cache, regardless of text length.
_CHUNK_WINDOWS = 1 << 16
_PLACE_BITS = 17
_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchoredRuns(NamedTuple):
    """Runs of windows anchored on the same n-gram occurrence. ``start`` is the offset within text ``row``."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def anchored_runs(
    data: np.ndarray, bounds: np.ndarray, width: int, gram: int
) -> Iterator[AnchoredRuns]:
    """Yield ordered runs that cover every ``width``-byte window in the texts of a ``byte_view`` exactly once."""
    size = _CHUNK_WINDOWS + width - 1
    powers, inverses = (
        np.cumprod(np.full(size, pow(_MULTIPLIER, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    positions = np.arange(size, dtype=np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    # Also break runs at text boundaries, and where windows start to cross into the next text.
    breaks = np.union1d(bounds, bounds - width + 1)
    for offset in range(0, len(data) - width + 1, _CHUNK_WINDOWS):
        chunk = data[offset : offset + size]
        num_grams = len(chunk) - gram + 1
        np.cumsum(chunk * inverses[: len(chunk)], out=sums[1 : len(chunk) + 1])
        hashes = (
            (sums[gram : gram + num_grams] - sums[:num_grams])
            * powers[gram - 1 : len(chunk)]
            * np.uint64(_MULTIPLIER)
        )
        # Pack the position into the low bits so that ties go to the leftmost n-gram.
        min_hashes = _sliding_minimum(
            hashes >> _PLACE_BITS << _PLACE_BITS | positions[:num_grams],
            width - gram + 1,
        )

        is_run_start = changes(min_hashes)
        is_run_start[
            breaks[slice(*np.searchsorted(breaks, [offset, offset + len(min_hashes)]))]
            - offset
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        row = np.searchsorted(bounds, offset + run_starts, "right") - 1
        in_bounds = offset + run_starts + width <= bounds[row + 1]
        anchor = (min_hashes[run_starts] >> _PLACE_BITS).astype(np.int64)
        columns = (
            row,
            offset + run_starts - bounds[row],
            np.diff(run_starts, append=len(min_hashes)),
            anchor,
        )
        if in_bounds.any():
            yield AnchoredRuns(*(column[in_bounds] for column in columns))
