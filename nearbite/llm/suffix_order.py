"""Depth-limited suffix arrays and longest-previous-factor arrays (Crochemore and Ilie 2008)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array, as indices into ``starts``, and the LCP array, which holds the length in bytes of each
    suffix's longest common prefix with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each sorted suffix's maximum LCP length with any suffix at a strictly smaller position.

    LCP lengths never increase with distance in suffix order, so only the nearest suffix with a smaller position on
    each side needs checking. Lengths below ``min_length`` are returned as 0.
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous suffix at a smaller position, using vectorised pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
