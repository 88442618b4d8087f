"""NumPy views of Arrow text columns, for vectorized processing of whole batches."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19

WHITESPACE = b" \t\n\v\f\r"

# 2^64 divided by the golden ratio: an odd multiplier for polynomial hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a `TextBuffer`, with the row index of each range."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


class TextBuffer:
    """UTF-8 texts in one contiguous buffer. Row `i` is `data[offsets[i] : offsets[i + 1]]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array, terminator: bytes = b"") -> Self:
        """Build from an Arrow column, appending `terminator` to each text. Nulls count as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if terminator:
            empty, separator = (
                pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
            )
            column = pc.binary_join_element_wise(column, empty, separator)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts, without padding."""
        return self._padded[:-8]

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `byte_values`."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of True in `mask`, which must be False at each row's last byte."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, self.rows_at(starts))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. `positions` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def load(self, starts: np.ndarray, lengths: np.ndarray | int = 8) -> np.ndarray:
        """Read up to the first eight bytes of each range as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        lengths = ends - starts
        hash_sums = (
            mix(self.load(starts, lengths)) + lengths.astype(np.uint64) * HASH_BASE
        )
        long_ranges = np.flatnonzero(lengths > 8)
        range_idx, block_idx = expand_counts((lengths[long_ranges] - 1) // 8)
        block_starts = starts[long_ranges][range_idx] + 8 * (block_idx + 1)
        block_hashes = mix(
            self.load(block_starts, ends[long_ranges][range_idx] - block_starts)
        )
        block_hashes = mix(block_hashes + (block_idx + 1).astype(np.uint64) * HASH_BASE)
        hash_sums[long_ranges] += np.add.reduceat(
            block_hashes, np.flatnonzero(block_idx == 0)
        )
        return mix(hash_sums)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each range into an Arrow binary array."""
        data = self.data.tobytes()
        ranges = zip(starts.tolist(), ends.tolist())
        return pa.array(
            (data[start:end] for start, end in ranges), pa.binary(), size=len(starts)
        )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `sizes`, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs `(i, j)` for every `j` in `range(counts[i])`, as two arrays."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - sizes_to_offsets(counts)[parent_idx]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    order = np.argsort(values)
    _, run_lengths = find_equal_runs(values[order])
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def sum_by_row(
    rows: np.ndarray, n_rows: int, values: np.ndarray | None = None
) -> np.ndarray:
    """Sum the integer `values` per row, or count each row's entries if `values` is None."""
    return np.bincount(rows, values, n_rows).astype(np.int64)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array backed by a byte buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Group `values` into one list per row. They must already be sorted by `rows`."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sum_by_row(rows, n_rows)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_byte_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, least: int = 16
) -> Iterator[slice]:
    """Split a column into slices of up to `max_bytes`, counting at least `least` bytes per row.

    A text longer than `max_bytes` gets its own slice.
    """
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), least)
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(texts):
        stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop
