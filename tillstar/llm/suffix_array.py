"""Sparse suffix array and longest previous factor (LPF) array over selected suffixes of a byte array.

Among the suffixes that start earlier than a given suffix, the one with the longest common prefix (LCP)
is the nearest one in suffix order, on either side (Crochemore and Ilie, 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return the order and each one's LCP with its predecessor."""
    prefixes = sliding_window_view(data, depth)
    order = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    sorted_prefixes = prefixes[starts[order]]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int, shortest: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each suffix's longest match with an earlier suffix, and that suffix's index in ``starts``.

    ``starts`` must be ascending. Each suffix must have at least ``depth`` bytes, and only that many are
    compared. Factors of fewer than ``shortest`` bytes are skipped and get length 0 and source -1.
    """
    order, lcp = suffix_array(data, starts, depth)
    left_lcp, left_sources = _previous_smaller(order, lcp, shortest)
    right_lcp, right_sources = (
        array[::-1]
        for array in _previous_smaller(order[::-1], np.roll(lcp, -1)[::-1], shortest)
    )
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(left_lcp, right_lcp)
    sources[order] = np.where(left_lcp >= right_lcp, left_sources, right_sources)
    return lengths, sources


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each position's previous smaller value by pointer jumping, and return the LCP with it and that value."""
    nearest = np.arange(-1, len(positions) - 1)
    lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (lcp[active] >= shortest) & (positions[nearest[active]] > positions[active])
        ]
        skipped = nearest[active]
        lcp[active], nearest[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            nearest[skipped],
        )
    found = lcp >= shortest
    return np.where(found, lcp, 0), np.where(found, positions[nearest], -1)
