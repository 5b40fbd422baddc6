"""Longest previous factor (LPF) computation using a suffix array, for one block of suffixes within a task."""

from __future__ import annotations

import numpy as np


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any earlier suffix.

    ``suffixes`` has one row of bytes per suffix, in text order, truncated to the comparison depth. Among the earlier
    suffixes, the best match is the nearest predecessor or successor in the suffix array (Crochemore and Ilie, 2008).
    """
    depth = suffixes.shape[1]
    suffix_array = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    sorted_suffixes = suffixes[suffix_array]
    is_mismatch = sorted_suffixes[1:] != sorted_suffixes[:-1]
    first_mismatch = is_mismatch.argmax(axis=1)
    lcp = np.where(
        is_mismatch[np.arange(len(is_mismatch)), first_mismatch], first_mismatch, depth
    )

    previous_lcp = _common_with_previous_smaller(suffix_array, lcp)
    next_lcp = _common_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(suffixes), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _common_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each entry's LCP length with the nearest preceding entry that has a smaller position.

    Uses vectorised pointer jumping: at each step, every entry adopts the pointer of the entry it points to. The LCP
    across a jump is the minimum of ``adjacent_lcp`` over that range, so a search also stops when it reaches 0.
    """
    lcp = np.concatenate([[0], adjacent_lcp])
    pointers = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero((lcp > 0) & (positions[pointers] > positions))
    while len(active):
        targets = pointers[active]
        lcp[active] = new_lcp = np.minimum(lcp[active], lcp[targets])
        pointers[active] = new_targets = pointers[targets]
        active = active[(new_lcp > 0) & (positions[new_targets] > positions[active])]
    return lcp
