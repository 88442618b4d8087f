"""Compute longest common prefixes (LCP) from a Burrows-Wheeler transform (BWT).

Uses the breadth-first interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013). It
finds the values of the LCP array in increasing order, so it can stop early at the required length.
"""

import numpy as np

from usagemill.llm.arrays import (
    TextBuffer,
    find_equal_runs,
    expand_counts,
    sizes_to_offsets,
)

_SENTINEL = 0


def find_duplicate_windows(
    texts: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and offset of each `length`-byte window seen earlier in `texts`, in order."""
    symbols = _encode_symbols(texts)
    suffixes = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffixes - 1], length)
    starts = np.flatnonzero(lcp < length)
    sizes = np.diff(starts, append=len(suffixes))
    duplicates = np.sort(
        suffixes[suffixes != np.repeat(np.minimum.reduceat(suffixes, starts), sizes)]
    )
    row_starts = texts.offsets + np.arange(len(texts) + 1)
    rows = np.searchsorted(row_starts, duplicates, side="right") - 1
    return rows, duplicates - row_starts[rows]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of texts that each end in symbol 0. Equal suffixes keep their order.

    Suffixes in copies of a passage stay tied over its whole length and have the same relative
    order throughout. Prefix doubling therefore runs only at branch points, where tied suffixes
    diverge. Every other tied suffix (a follower) takes its order from the next branching or
    uniquely ranked suffix (its leader).
    """
    ranks, tied, depth = _compute_initial_ranks(symbols)
    tied = _refine_ranks(ranks, tied, ranks[tied + depth])
    is_branching = _is_branching_group(ranks, tied)
    tied, followers = tied.compress(is_branching), tied.compress(~is_branching)
    leaders = np.arange(len(symbols) + 1)
    leaders[followers] = len(symbols)
    leaders = np.minimum.accumulate(leaders[::-1])[::-1]

    # Invariant: tied suffixes are identical up to their jump targets.
    tied = _refine_ranks(ranks, tied, ranks[tied + 1])
    jumps = leaders[1:].copy()
    while len(tied):
        targets = jumps[tied]
        jumps[tied] = jumps[targets]
        tied = _refine_ranks(ranks, tied, ranks[targets])
    _refine_ranks(ranks, followers, ranks[leaders[followers]])

    suffixes = np.empty_like(ranks)
    suffixes[ranks] = np.arange(len(ranks))
    return suffixes


def build_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_length`.

    The suffixes that share a prefix form an interval. Backward extension of all intervals for one
    prefix length gives those for the next length. An interval end seen for the first time
    separates two suffixes whose LCP is exactly the shorter length. Only intervals with a new end
    are extended further, so their number is bounded by the number of suffixes.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_length, np.int32)
    lcp[[0, -1]] = 0
    # Treat each sentinel as a distinct symbol so that matches cannot cross text boundaries.
    bounds = np.union1d(np.arange(index.first_rows[_SENTINEL + 1]), index.first_rows)
    lows, highs = bounds[:-1], bounds[1:]
    for length in range(max_length):
        unvisited = np.flatnonzero(lcp[highs] == max_length)
        if not len(unvisited):
            break
        lcp[highs[unvisited]] = length
        lows, highs = index.extend(lows[unvisited], highs[unvisited])
    return lcp[:-1]


class _RunLengthIndex:
    """Index over a run-length encoded BWT, which has few runs when the text is repetitive."""

    def __init__(self, bwt: np.ndarray):
        self.first_rows = sizes_to_offsets(np.bincount(bwt))
        self._starts, run_lengths = find_equal_runs(bwt)
        self._ends = self._starts + run_lengths
        n_runs = len(run_lengths)
        self._run_at = np.repeat(np.arange(n_runs), run_lengths)

        symbols = bwt[self._starts]
        order = np.argsort(symbols, kind="stable")
        # A backward step (LF mapping) shifts all suffixes in a run by the same number of rows.
        self._shifts = np.empty_like(order)
        self._shifts[order] = (
            sizes_to_offsets(run_lengths[order])[:-1] - self._starts[order]
        )

        same_idx = np.flatnonzero(np.diff(symbols[order]) == 0)
        self._previous = np.full(n_runs, -1)
        self._next = np.full(n_runs, n_runs)
        self._previous[order[same_idx + 1]], self._next[order[same_idx]] = (
            order[same_idx],
            order[same_idx + 1],
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals obtained by prepending one symbol to each interval's prefix.

        A symbol's first run in an interval gives a lower bound and its last run an upper bound.
        The new intervals are disjoint, so sorting the bounds separately pairs them up.
        """
        first_runs = self._run_at[lows]
        last_runs = self._run_at[highs - 1]
        interval_idx, run_offsets = expand_counts(last_runs - first_runs + 1)
        base_runs = first_runs[interval_idx]
        runs = base_runs + run_offsets
        low_idx = np.flatnonzero(self._previous[runs] < base_runs)
        high_idx = np.flatnonzero(self._next[runs] > last_runs[interval_idx])
        low_runs = runs[low_idx]
        high_runs = runs[high_idx]
        lows = (
            np.maximum(self._starts[low_runs], lows[interval_idx[low_idx]])
            + self._shifts[low_runs]
        )
        highs = (
            np.minimum(self._ends[high_runs], highs[interval_idx[high_idx]])
            + self._shifts[high_runs]
        )
        lows, highs = np.sort(lows), np.sort(highs)
        n_sentinels = np.searchsorted(lows, self.first_rows[_SENTINEL + 1])
        return lows[n_sentinels:], highs[n_sentinels:]


def _compute_initial_ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Rank suffixes by their first `depth` symbols; return the ranks, tied suffixes and `depth`.

    A rank is the number of smaller suffixes. A suffix that ends within `depth` is never tied.
    """
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 4)
    depth = (63 - n.bit_length()) // symbol_bits
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
    keys = np.zeros(n, np.int64)
    is_within_text = np.ones(n, bool)
    for offset in range(depth):
        is_within_text &= padded[offset : offset + n] != _SENTINEL
        keys <<= symbol_bits
        keys |= padded[offset : offset + n] * is_within_text
    keys, suffixes = _sort_key_index_pairs(keys, np.arange(n), n.bit_length())
    is_run_start = _flag_run_starts(keys) | (keys & (1 << symbol_bits) - 1 == _SENTINEL)
    ranks = np.empty(n, np.int64)
    ranks[suffixes] = _get_run_start_indices(is_run_start)
    return ranks, _drop_singleton_runs(suffixes, is_run_start), depth


def _refine_ranks(
    ranks: np.ndarray, tied: np.ndarray, next_ranks: np.ndarray
) -> np.ndarray:
    """Refine `ranks` in place for complete groups of `tied` suffixes; return those still tied, in order."""
    bits = len(ranks).bit_length()
    keys, tied = _sort_key_index_pairs(ranks[tied] << bits | next_ranks, tied, bits)
    old_ranks = keys >> bits
    is_run_start = _flag_run_starts(keys)
    ranks[tied] = (
        old_ranks
        + _get_run_start_indices(is_run_start)
        - _get_run_start_indices(_flag_run_starts(old_ranks))
    )
    return _drop_singleton_runs(tied, is_run_start)


def _is_branching_group(ranks: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Flag the sorted `tied` suffixes whose group has multiple ranks at the next position."""
    groups = ranks[tied]
    is_branching = np.zeros(len(ranks), bool)
    is_branching[
        groups.compress(_flag_run_starts(ranks[tied + 1]) & ~_flag_run_starts(groups))
    ] = True
    return is_branching[groups]


def _sort_key_index_pairs(
    keys: np.ndarray, indices: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys with their `bits`-bit indices, packed into one integer for speed when they fit."""
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.lexsort([indices, keys])
        return keys[order], indices[order]
    packed = keys << bits | indices
    packed.sort()
    return packed >> bits, packed & (1 << bits) - 1


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _get_run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _drop_singleton_runs(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    return values.compress(~(is_run_start & np.roll(is_run_start, -1)))


def _encode_symbols(texts: TextBuffer) -> np.ndarray:
    """Encode bytes as dense codes starting at 1, with `_SENTINEL` after each text."""
    codes = np.cumsum(np.bincount(texts.data, minlength=256) > 0).astype(np.uint16)
    return np.insert(codes[texts.data], texts.offsets[1:], _SENTINEL)
