"""Detect which seeds occur elsewhere in a corpus, shuffling four bytes per seed.

Each shard packs the truncated hashes of its distinct seeds into one block per bucket. All blocks of a bucket
are shuffled to one task, which returns one bit per seed for each block. Seeds are therefore never exploded
into rows, and even the most frequent seed takes a single entry per shard. Hash collisions can cause false
positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import (
    BatchFunction,
    to_binary_array,
    unpack_binary_array,
    map_groups,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)
from footfall.session import setting, stored_step

# Approximate number of entries per bucket, which are sorted at once. At this size about 1 in 500 collides.
BUCKET_SEEDS = 4_000_000

_HASH_BITS = 31


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the Parquet reader batch size, so that only a few materialized shards are read at a time."""
    return setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "8")


def map_single_rows(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each row of ``df`` as a single-row batch. Intended for large rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(batch.slice(i, 1))

    return df.mapInArrow(apply, schema)


@dataclass(frozen=True)
class SeedOccurrenceLookup:
    """Checks whether each seed has an earlier marked occurrence, or a later one if ``step`` is -1.

    A shard is a row whose ``shard`` number increases in corpus order. ``seeds`` returns the shard's 64-bit
    seeds in that order, and a mask of the marked ones.
    """

    seeds: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    n_buckets: int
    step: int

    @classmethod
    def of(
        cls, extract_seeds: Callable, n_seeds: int, step: int = 1
    ) -> SeedOccurrenceLookup:
        """Create a lookup with enough buckets for a corpus of about ``n_seeds`` seeds."""
        return cls(extract_seeds, n_seeds // BUCKET_SEEDS + 1, step)

    def found(self, shard: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the seeds with such an occurrence in any shard. Requires the ``answers`` column."""
        keys, order, is_marked = self._sorted(shard)
        key_starts = find_run_starts(keys)
        block_sizes = np.diff(
            find_run_starts(keys[key_starts] >> _HASH_BITS), append=len(key_starts)
        )
        bits = np.unpackbits(
            unpack_binary_array(shard["answers"].flatten(), np.uint8)[0]
        )
        marks_before = np.cumsum(is_marked, dtype=np.int32) - is_marked
        is_found = np.empty(len(keys), bool)
        baseline_marks = marks_before[key_starts] - bits[_bit_positions(block_sizes)]
        is_found[order] = marks_before > np.repeat(
            baseline_marks, np.diff(key_starts, append=len(keys))
        )
        return is_found[:: self.step]

    def _sorted(
        self, shard: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the seeds' bucket-and-hash keys, scan positions and marks, sorted by key and then by position."""
        seeds, is_marked = (values[:: self.step] for values in self.seeds(shard))
        n_keys = self.n_buckets << _HASH_BITS
        index_bits = len(seeds).bit_length()
        keys = seeds % np.uint64(n_keys)
        if n_keys.bit_length() + index_bits > 64:
            order = np.argsort(keys, kind="stable")
            return keys[order], order, is_marked[order]
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        keys <<= index_bits
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        order = (keys & (1 << index_bits) - 1).view(np.int64)
        return keys >> index_bits, order, is_marked[order]

    def _ask(self, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        seeds, is_marked = self.seeds(shard)
        entries = np.sort(
            seeds % np.uint64(self.n_buckets << _HASH_BITS) << 1 | ~is_marked
        )
        entries = entries[find_run_starts(entries >> 1)] ^ 1
        keys = entries >> 1
        entries = entries.astype(np.uint32)
        bucket_starts = find_run_starts(keys >> _HASH_BITS)
        yield pa.record_batch(
            {
                "shard": np.repeat(shard["shard"].to_numpy(), len(bucket_starts)),
                "bucket": (keys[bucket_starts] >> _HASH_BITS).astype(np.int32),
                "block": to_binary_array(
                    entries.view(np.uint8),
                    entries.itemsize * np.diff(bucket_starts, append=len(keys)),
                ),
            }
        )

    def _answer(self, bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bucket = bucket.take(np.argsort(self.step * bucket["shard"].to_numpy()))
        entries, block_sizes = unpack_binary_array(bucket["block"], np.uint32)
        sort_keys = (entries >> 1).astype(np.uint64) << 32
        sort_keys |= np.arange(len(entries), dtype=np.uint32)
        sort_keys.sort()
        order = sort_keys.astype(np.uint32)
        entries = entries[order]
        last_marked = np.maximum.accumulate(entries * (entries & 1))
        bits = np.zeros(8 * _packed_sizes(block_sizes).sum(), bool)
        bits[
            _bit_positions(block_sizes)[order[1:][last_marked[:-1] == entries[1:] | 1]]
        ] = True
        bitmaps = to_binary_array(np.packbits(bits), _packed_sizes(block_sizes))
        yield bucket.select(["shard", "bucket"]).append_column("block", bitmaps)


def with_lookup_results(shards: DataFrame, census: SeedOccurrenceLookup) -> DataFrame:
    """Add the ``answers`` column that :meth:`SeedOccurrenceLookup.found` needs to the materialized ``shards``.

    Shards without seeds are dropped.
    """
    return shards.join(_answers(shards, census).hint("merge"), "shard")


@stored_step
def _answers(shards: DataFrame, census: SeedOccurrenceLookup) -> DataFrame:
    schema = "shard long, bucket int, block binary"
    blocks = map_groups(
        map_single_rows(shards, census._ask, schema),
        "bucket",
        census._answer,
        schema,
        batch_rows=1,
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("bucket", "block")))
    return blocks.groupBy("shard").agg(sorted_blocks["block"].alias("answers"))


def _packed_sizes(block_sizes: np.ndarray) -> np.ndarray:
    return -(-block_sizes // 8)


def _bit_positions(block_sizes: np.ndarray) -> np.ndarray:
    """Return the bit position of every entry when blocks of the given sizes are byte-aligned."""
    return expand_ranges(
        8 * lengths_to_offsets(_packed_sizes(block_sizes))[:-1], block_sizes
    )
