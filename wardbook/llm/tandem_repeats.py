"""Find all maximal repetitions in a symbol array using an enhanced suffix array.

Implements the Stoye-Gusfield branching tandem repeat test on the LCP intervals of Abouelhoda, Kurtz
and Ohlebusch. A square is *branching* if the next symbol breaks its period, and every repetition
ends in such a square. Its halves start two suffixes in different children of the interval whose
depth equals the period. At least one of them is outside the largest child, so only the smaller
children are searched, for O(n log n) tests in total. Intervals are stored in arrays; no tree is
built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardbook.llm.words import ranges

# Approximate number of symbols compared, or suffixes tested, per batch.
_BATCH = 1 << 20
_LOW_32_BITS_MASK = 0xFFFFFFFF


def maximal_repetitions(symbols: np.ndarray) -> np.ndarray:
    """Return three rows: the start, length and smallest period of each maximal repetition.

    A repetition is at least two periods long. Symbols must be non-negative.
    """
    # The sentinel stops comparisons in both directions, because index -1 also points to it.
    symbols = np.append(symbols, -1)
    squares = np.sort(np.concatenate(list(_branching_squares(symbols))))
    ends = squares >> 32
    periods = squares & _LOW_32_BITS_MASK
    repetitions = [np.zeros((3, 0), np.int64)]
    while len(ends):
        # The shortest square at each end position is primitive. Rotating it left yields its
        # repetition, which subsumes any longer square with the same end that fits inside it.
        is_shortest = np.diff(ends, prepend=-1) != 0
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + _match_lengths(
            symbols, end - 2 * period - 1, end - period - 1, step=-1
        )
        repetitions.append(np.stack([end - length, length, period]))
        is_uncovered = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[is_uncovered]
        periods = periods[is_uncovered]
    return np.concatenate(repetitions, axis=1)


def _branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of branching squares, each packed as `end << 32 | period`."""
    suffixes, ranks = _suffix_array(symbols)
    intervals = _lcp_intervals(_lcp_array(symbols, suffixes, ranks))
    _, start, end, largest_start, largest_end = intervals
    cumulative_tests = np.cumsum(end - start - (largest_end - largest_start))
    for batch in np.split(
        intervals, np.flatnonzero(np.diff(cumulative_tests // _BATCH)) + 1, axis=1
    ):
        depths, start, end, largest_start, largest_end = batch
        for lo, hi in ((start, largest_start), (largest_end, end)):
            interval = np.repeat(np.arange(len(lo)), hi - lo)
            pos = suffixes[ranges(lo, hi - lo)]
            depth = depths[interval]
            right_rank = ranks[pos + depth]
            left_rank = ranks[np.maximum(pos - depth, -1)]
            is_first_half = (start[interval] <= right_rank) & (
                right_rank < end[interval]
            )
            is_first_half &= symbols[pos + depth] != symbols.take(
                pos + 2 * depth, mode="clip"
            )
            is_second_half = (largest_start[interval] <= left_rank) & (
                left_rank < largest_end[interval]
            )
            yield (pos[is_first_half] + 2 * depth[is_first_half]) << 32 | depth[
                is_first_half
            ]
            yield (pos[is_second_half] + depth[is_second_half]) << 32 | depth[
                is_second_half
            ]


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    suffixes = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = np.zeros_like(suffixes)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        reordered = suffixes[tied[order]]
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = reordered
        ranks[reordered] = np.maximum.accumulate(tied * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[is_tied]
        reordered = reordered[is_tied]
        keys = ranks[reordered] << 32 | ranks[reordered + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes, ranks


def _lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix and its sorted predecessor, with a 0 at both ends.

    Adjacent suffixes preceded by the same symbol continue an earlier match and are not compared.
    """
    predecessors = suffixes[ranks - 1]
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = np.zeros_like(suffixes)
    match_ends[irreducible] = irreducible + _match_lengths(
        symbols, irreducible, predecessors[irreducible], step=1
    )
    lcp = np.maximum.accumulate(match_ends)[suffixes] - suffixes
    return np.concatenate([[0], lcp[1:], [0]])


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return five rows: each interval's depth, half-open rank range and largest child's range."""
    splits = np.flatnonzero(lcp)
    last_index = len(lcp) - 1
    # Sorting by depth, then position, makes the split points of each interval contiguous.
    by_depth = np.sort(lcp[splits] << 32 | splits)
    depths = by_depth >> 32
    splits = by_depth & _LOW_32_BITS_MASK
    starts = _last_at_most(lcp, splits - 1, depths)
    ends = last_index - _last_at_most(lcp[::-1], last_index - splits - 1, depths)
    first_splits = np.flatnonzero(lcp[starts] < depths)
    last_splits = np.flatnonzero(lcp[ends] < depths)
    children = np.maximum(
        (splits - starts) << 32 | starts, (ends - splits) << 32 | splits
    )
    size, start = np.divmod(np.maximum.reduceat(children, first_splits), 1 << 32)
    return np.stack(
        [
            depths[first_splits],
            starts[first_splits],
            ends[last_splits],
            start,
            start + size,
        ]
    )


def _last_at_most(
    values: np.ndarray, max_indices: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the last index at or before each of `max_indices` whose value is at most its limit.

    Assumes that `values[0]` satisfies every limit.
    """
    indices = max_indices - (values[max_indices] > limits)
    unresolved = np.flatnonzero(values[indices] > limits)
    if len(unresolved):
        pair_minima = np.minimum(values[:-1:2], values[1::2])
        limits = limits[unresolved]
        right_indices = (
            2 * _last_at_most(pair_minima, (indices[unresolved] - 1) // 2, limits) + 1
        )
        indices[unresolved] = right_indices - (values[right_indices] > limits)
    return indices


def _match_lengths(
    symbols: np.ndarray, positions: np.ndarray, other: np.ndarray, step: int
) -> np.ndarray:
    """Count consecutive matching symbols from each pair of positions, in the `step` direction."""
    lengths, active, width = np.zeros_like(positions), np.arange(len(positions)), 1
    while len(active):
        offsets = (lengths[active] + np.arange(width)[:, None]) * step
        left, right = (
            symbols.take(pos[active] + offsets, mode="wrap")
            for pos in (positions, other)
        )
        match_counts = np.logical_and.accumulate(left == right).sum(axis=0)
        lengths[active] += match_counts
        active = active[match_counts == width]
        width = min(2 * width, _BATCH // (len(active) + 1) + 1)
    return lengths
