"""Per-task suffix sorting with logarithmic-time comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte orders them. Comparisons stop at a fixed ``depth``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assayfold.llm.words import ranges

LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_HASH_BASE = 0x9E3779B97F4A7C15
_BATCH_BYTES = 2**20


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of all prefixes of a byte array."""

    def __init__(self, data: np.ndarray, base: int = _HASH_BASE) -> None:
        self._base = base
        self._powers = _powers(base, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def of_windows(self, length: int) -> np.ndarray:
        """Return a position-independent hash of every substring of ``length`` bytes."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * _powers(pow(self._base, -1, 2**64), len(window_sums))

    def common_extension(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Return hash-based LCP lengths of the suffixes at ``a`` and ``b``, capped at ``depth``."""
        sums, lcp = self._sums, np.zeros(len(a), np.int64)
        prefix_a = sums[a]
        prefix_b = sums[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        for bit in reversed(range(depth.bit_length())):
            length = np.minimum(lcp + (1 << bit), depth)
            matches = (sums[a + length] - prefix_a) * power_b == (
                sums[b + length] - prefix_b
            ) * power_a
            np.maximum(lcp, length * matches, out=lcp)
        return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    base: int = _HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``starts`` and return the order and each suffix's LCP with the next.

    The last suffix in a bucket has an LCP of 0. Adjacent suffixes are compared byte by byte, which
    validates the whole order. If a hash collision corrupted it, the sort is retried without hashes.
    """
    hashes = PrefixHashes(data, base)
    pair_indices = np.flatnonzero(
        ranges(1, bucket_sizes) < np.repeat(bucket_sizes, bucket_sizes)
    )
    lcp = np.zeros(len(starts), np.int64)
    for extension in (
        lambda a, b: hashes.common_extension(a, b, depth),
        lambda a, b: _compute_exact_lcp(data, a, b, depth),
    ):
        order = _merge_sort(data, starts, bucket_sizes, depth, extension)
        a, b = order[pair_indices], order[pair_indices + 1]
        lcp[pair_indices] = _compute_exact_lcp(data, a, b, depth)
        if _is_ordered(data, a, b, lcp[pair_indices], depth).all():
            break
    return order, lcp


def _merge_sort(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    extension: LcpFunction,
) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once.

    Each suffix in a right run is inserted into the left run by binary search, and the suffixes of
    the left run fill the remaining positions.
    """
    order = starts.copy()
    slots = np.arange(len(starts))
    ranks, sizes, width = (
        ranges(0, bucket_sizes),
        np.repeat(bucket_sizes, bucket_sizes),
        1,
    )
    while (unsorted := sizes > width).any():
        slots = slots[unsorted]
        ranks = ranks[unsorted]
        sizes = sizes[unsorted]
        suffixes = order[slots]
        is_right = (ranks & width) > 0
        right = np.flatnonzero(is_right)
        keys = suffixes[right]
        left_starts = right - ranks[right] % (2 * width)
        offsets = np.zeros(len(right), np.int64)
        for stride in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            pivots = suffixes[left_starts + offsets + stride - 1]
            offsets += stride * _is_ordered(
                data, pivots, keys, extension(pivots, keys), depth
            )
        # Hash collisions can misorder insertion points; keep them monotonic so no suffix is lost.
        positions = (
            np.maximum.accumulate(left_starts + offsets) - left_starts + right - width
        )
        is_free = np.ones(len(slots), bool)
        is_free[positions] = False
        order[slots[positions]], order[slots[is_free]] = keys, suffixes[~is_right]
        width *= 2
    return order


def _is_ordered(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    offsets = np.minimum(lcp, depth - 1)
    return data[a + offsets] <= data[b + offsets]


def _compute_exact_lcp(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int
) -> np.ndarray:
    windows = sliding_window_view(data, depth)
    lcp = np.empty(len(a), np.int64)
    batch_size = _BATCH_BYTES // depth + 1
    for i in range(0, len(a), batch_size):
        differs = windows[a[i : i + batch_size]] != windows[b[i : i + batch_size]]
        first_diff = differs.argmax(axis=1)
        lcp[i : i + batch_size] = np.where(
            (first_diff > 0) | differs[:, 0], first_diff, depth
        )
    return lcp


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
