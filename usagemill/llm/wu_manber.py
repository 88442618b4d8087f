"""Multi-pattern byte string search (Wu and Manber, 1994), vectorized with NumPy."""

import numpy as np

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer

# The shortest pattern bounds the maximum shift, so each length class gets its own shift table.
_LENGTH_CLASSES = (4, 8, 16, 32)
_MAX_WINDOW = 64

# The text is split into chunks of this many windows, and all chunk cursors advance in lockstep.
_WINDOWS_PER_STRETCH = 16


class PatternSet:
    """Patterns, given as byte ranges of a buffer, with their shift tables and suffix buckets."""

    def __init__(self, buffer: TextBuffer, starts: np.ndarray, ends: np.ndarray):
        self._buffer = buffer
        self._starts = starts
        self._lengths = ends - starts
        length_classes = np.searchsorted(_LENGTH_CLASSES, self._lengths, side="right")
        ids_by_class = (
            np.flatnonzero(length_classes == class_id)
            for class_id in np.unique(length_classes)
        )
        self._tables = [
            _ShiftTable(buffer, ends, ids, self._lengths[ids].min())
            for ids in ids_by_class
        ]

    def find(self, text: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern id, start and end of every match, including overlapping matches."""
        empty_candidates = np.empty((2, 0), np.int64)
        pattern_ids, ends = np.hstack(
            [empty_candidates, *(table.candidates(text) for table in self._tables)]
        )
        starts = ends - self._lengths[pattern_ids]

        is_mismatch = starts < 0
        candidate_indices, word_offsets = arrays.expand_counts(
            np.where(is_mismatch, 0, (ends - starts + 7) // 8)
        )
        remaining_bytes = (ends - starts)[candidate_indices] - 8 * word_offsets
        actual = text.load(
            starts[candidate_indices] + 8 * word_offsets, remaining_bytes
        )
        expected = self._buffer.load(
            self._starts[pattern_ids][candidate_indices] + 8 * word_offsets,
            remaining_bytes,
        )
        is_mismatch[candidate_indices[actual != expected]] = True
        return pattern_ids[~is_mismatch], starts[~is_mismatch], ends[~is_mismatch]


class _ShiftTable:
    """Block shifts and suffix buckets for the last `window` bytes of a subset of the patterns."""

    def __init__(
        self,
        buffer: TextBuffer,
        ends: np.ndarray,
        pattern_ids: np.ndarray,
        min_length: int,
    ):
        ends = ends[pattern_ids]
        self._window = min(int(min_length), _MAX_WINDOW)
        self._block = min(self._window // 2 + 1, 8)
        self._bits = min((len(pattern_ids) * self._window).bit_length() + 2, 25)
        max_shift = self._window - self._block + 1
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._blocks(buffer, ends - shift)] = shift
        suffix_hashes = buffer.hashes(ends - self._window, ends)
        sort_order = np.argsort(suffix_hashes)
        self._suffixes = suffix_hashes[sort_order]
        self._patterns = pattern_ids[sort_order]

    def candidates(self, text: TextBuffer) -> np.ndarray:
        """Return candidate matches as a two-row array of pattern ids and end positions."""
        ends = self._stops(text)
        suffix_hashes = text.hashes(ends - self._window, ends)
        bucket_starts = np.searchsorted(self._suffixes, suffix_hashes)
        end_indices, bucket_offsets = arrays.expand_counts(
            np.searchsorted(self._suffixes, suffix_hashes, "right") - bucket_starts
        )
        return np.stack(
            [
                self._patterns[bucket_starts[end_indices] + bucket_offsets],
                ends[end_indices],
            ]
        )

    def _stops(self, text: TextBuffer) -> np.ndarray:
        """Scan the text and return the positions with a shift of zero, where a match may end."""
        chunk_size = _WINDOWS_PER_STRETCH * self._window
        cursors = np.arange(self._window, len(text.data) + 1, chunk_size)
        chunk_ends = np.minimum(cursors + chunk_size, len(text.data) + 1)
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._blocks(text, cursors)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < chunk_ends
            cursors = cursors[is_active]
            chunk_ends = chunk_ends[is_active]
        return np.concatenate(zero_shift_positions)

    def _blocks(self, text: TextBuffer, ends: np.ndarray) -> np.ndarray:
        blocks = text.load(ends - self._block, self._block)
        return (blocks * arrays.HASH_BASE >> (64 - self._bits)).view(np.int64)
