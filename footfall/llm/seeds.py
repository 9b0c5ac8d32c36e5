"""Duplicate detection helpers: compute minimizers within a task and find duplicate keys across the corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import lengths_to_offsets, expand_ranges, find_run_starts
from footfall.operators.joins import lookup_join
from footfall.session import materialize, stored_step

# Fibonacci hashing multiplier: the odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Minimizers(NamedTuple):
    """Parallel arrays with each minimizer's text index, first window, number of windows and position."""

    text: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    position: np.ndarray


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``length`` consecutive values."""
    return _mix_hash(
        reduce_sliding_windows(
            values.astype(np.uint64),
            length,
            lambda left, right: _mix_hash(left) + right,
        )
    )


def find_minimizers(
    hashes: np.ndarray, window_size: int, starts: np.ndarray, counts: np.ndarray
) -> Minimizers:
    """Group sliding windows of ``window_size`` hashes by their minimum hash.

    Text i has ``counts[i]`` windows beginning at ``starts[i]``. Equal windows have the same minimum
    hash. In periodic text that hash recurs every few positions, so from its second occurrence on,
    ``window_size`` windows share one minimizer. Periodic text therefore yields no more minimizers
    than any other text.
    """
    packed_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    windows = expand_ranges(starts, counts)
    offsets = lengths_to_offsets(counts)
    min_positions = (
        reduce_sliding_windows(packed_hashes, window_size, np.minimum)[windows]
        & _LOW_32_BITS_MASK
    ).view(np.int64)

    change_points = find_run_starts(min_positions)
    is_new = np.zeros(len(change_points), bool)
    is_new[find_run_starts(hashes[min_positions[change_points]])] = is_new[
        np.searchsorted(change_points, offsets[:-1][counts > 0])
    ] = True
    run_starts = change_points[is_new | np.roll(is_new, 1)]
    chunk_counts = -(-np.diff(run_starts, append=len(windows)) // window_size)
    chunk_starts = np.repeat(run_starts, chunk_counts) + window_size * expand_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    text_indices = np.searchsorted(offsets, chunk_starts, side="right") - 1
    return Minimizers(
        text_indices,
        windows[chunk_starts],
        np.diff(chunk_starts, append=len(windows)),
        min_positions[chunk_starts],
    )


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce every sliding window in O(log ``window_size``) passes, each combining two smaller windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    product ^= product >> np.uint64(29)
    return product


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the count as ``n_rows``. Scans ``rows`` twice."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n_rows"))
    return lookup_join(rows, _repeated_keys(counts), [key])


def find_later_occurrences(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all rows except each key's first by ``order_cols``, adding that row's values as the struct ``first``.

    Each row is joined to one aggregate row, so a key with n rows costs O(n), not O(n^2). Scans ``rows`` twice.
    """
    first_per_key = rows.groupBy(*keys).agg(
        F.min(F.struct(*order_cols)).alias("first"), F.count("*").alias("n_rows")
    )
    return (
        lookup_join(rows, _repeated_keys(first_per_key), keys)
        .filter(F.struct(*order_cols) != F.col("first"))
        .drop("n_rows")
    )


@stored_step
def stored_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` to avoid expensive recomputation, and keep those whose ``key`` occurs more than once."""
    return filter_duplicate_keys(materialize(rows, "seeds"), key).drop("n_rows")


@stored_step
def _repeated_keys(counts: DataFrame) -> DataFrame:
    return counts.filter("n_rows > 1")
