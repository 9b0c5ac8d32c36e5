"""Suffix array construction and traversal for a single shard within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.batches import find_run_starts

# Sentinel used when a suffix has no preceding byte, or when a group of suffixes has different preceding bytes.
LEFT_DIVERSE = -1


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of non-zero tokens, sorted by suffix up to the next zero. The last token must be zero.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    suffix_array = np.flatnonzero(tokens)
    ranks = np.zeros(len(tokens), np.int64)
    tied = np.arange(len(suffix_array))
    keys = tokens[suffix_array].astype(np.int64)
    prefix_length = 1
    # Each zero separator gets a unique rank below all other tokens, so no tie continues past a separator.
    n_separators = len(tokens) - len(suffix_array)
    ranks[tokens == 0] = np.arange(n_separators)
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[key_order]]
        run_starts = find_run_starts(keys[key_order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[suffix_array[tied]] = n_separators + np.repeat(
            tied[run_starts], run_lengths
        )
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = (
            ranks[suffix_array[tied]] * len(tokens)
            + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def batch_lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search for the first index in each ``suffix_array`` range whose token is >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        below_target = tokens[suffix_array[mid]] < targets[active]
        low[active[below_target]] = mid[below_target] + 1
        high[active[~below_target]] = mid[~below_target]
        active = active[low[active] < high[active]]
    return low


def build_enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the given short suffixes of ``data`` and their longest-common-prefix (LCP) array."""
    width = int(lengths.max())
    suffixes = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[starts]
    suffixes &= sliding_window_view(
        np.repeat(np.uint8([255, 0]), width + 4), width + 4
    )[width + 4 - lengths]
    # Append the length as a tie-breaker to distinguish padding from real zero bytes.
    suffixes[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(suffixes.view(f"S{width + 4}").ravel(), kind="stable")

    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, width] = True
    return order, np.concatenate(
        [
            [0],
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            ),
        ]
    )


def left_diverse_intervals(
    lcp: list[int], preceding_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal repeats of a suffix array as ``(length, low, high)``, where entries ``low`` to ``high - 1``
    are all occurrences of the repeat.

    ``lcp`` is the longest-common-prefix array. A single stack-based pass traverses its interval tree bottom-up
    (Abouelhoda, Kurtz and Ohlebusch, 2004). Every interval is right-maximal, and it is yielded if its suffixes
    have different ``preceding_bytes``, which makes it left-maximal too.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for high, (depth, left_byte) in enumerate(
        zip([*lcp[1:], 0], preceding_bytes), start=1
    ):
        low = high - 1
        while depth < stack[-1][0]:
            length, low, interval_left_byte = stack.pop()
            if interval_left_byte != left_byte or left_byte == LEFT_DIVERSE:
                left_byte = LEFT_DIVERSE
                yield length, low, high
        if depth > stack[-1][0]:
            stack.append([depth, low, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = LEFT_DIVERSE
