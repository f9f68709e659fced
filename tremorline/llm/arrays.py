"""NumPy views of the Arrow batches that Spark passes to a task, processed in chunks of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text, so batches are processed in chunks of this size.
MAX_CHUNK_BYTES = 4 << 20
# The top two bits of a UTF-8 continuation byte.
_CONTINUATION = 0b10


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Offsets must run from 0 to ``len(values)``. Empty segments sum to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of an Arrow string or binary array."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte slices into an Arrow binary array."""
    offsets = lengths_to_offsets(lengths)
    return to_binary_array(
        data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])],
        offsets,
    )


def padded_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def chunk_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of texts, each no larger than ``max_bytes`` plus the size of its last text."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(changes(start_offsets // max_bytes)), len(texts)]
    ):
        yield texts[start:end]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key column so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key_col].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words on ASCII whitespace."""

    # The concatenated texts, each followed by a space, and their byte offsets.
    data: np.ndarray
    bounds: np.ndarray
    # A mask of non-whitespace bytes, and each word's start and end byte offset.
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The cumulative word count before each text, followed by the total word count.
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, bounds = byte_view(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, bounds, word_mask, starts, ends, np.searchsorted(starts, bounds)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def extents(
        self, text_indices: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
    ) -> np.ndarray:
        """Return the start and end offsets of word spans, in code points relative to the start of their text."""
        positions = np.array(
            [self.bounds[text_indices], self.starts[first_words], self.ends[last_words]]
        )
        positions -= np.searchsorted(
            np.flatnonzero(self.data >> 6 == _CONTINUATION), positions
        )
        return positions[1:] - positions[0]
