"""Lookup of the first occurrence of each seed in a corpus, both by seed alone and by seed and context.

As in the ``census`` module, seeds are shuffled in packed binary blocks and never exploded into rows. A shard looks
up only its own first occurrence of each seed and context, so a frequent passage costs one entry per shard and seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    to_binary_array,
    unpack_binary_array,
    map_groups,
    expand_ranges,
    find_run_starts,
)
from footfall.llm.census import map_single_rows
from footfall.session import materialize, stored_step

LOCATION_DTYPE = np.dtype(
    [("id", "<i8"), ("digest", "<i8"), ("word", "<i4"), ("low", "<i4"), ("high", "<i4")]
)
OCCURRENCE_DTYPE = np.dtype(
    [
        ("seed", "<u8"),
        ("context", "<u4"),
        ("has_context", "?"),
        ("place", LOCATION_DTYPE),
    ]
)
OCCURRENCE_SCHEMA = "n_seeds int, occurrences binary"

# Approximate number of occurrences per lookup bucket.
BUCKET_OCCURRENCES = 200_000

_LOOKUP_RESULT_DTYPE = np.dtype([("slot", "<i4"), ("place", LOCATION_DTYPE)])


def with_first_occurrences(packed: DataFrame) -> DataFrame:
    """Add the ``answers`` column of lookup results that :func:`first_places` reads.

    Each document's ``occurrences`` must be in text order.
    """
    shards = materialize(
        packed.withColumn("shard", F.monotonically_increasing_id()), "seeds"
    )
    return shards.join(_earlier_places(shards).hint("merge"), "shard", "left")


def first_places(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's occurrences and, for each, the first location of its seed and of its seed and context.

    The shard must include the ``answers`` column added by :func:`with_first_occurrences`.
    """
    occurrences = unpack_binary_array(shard["occurrences"], OCCURRENCE_DTYPE)[0]
    results = unpack_binary_array(shard["answers"].flatten(), _LOOKUP_RESULT_DTYPE)[0]
    slot_to_location = np.arange(2 * len(occurrences)) // 2
    slot_to_location[results["slot"]] = len(occurrences) + np.arange(len(results))
    locations = np.concatenate([occurrences["place"], results["place"]])
    return occurrences, locations.take(
        slot_to_location[2 * _find_earliest_occurrences(occurrences) + [0, 1]]
    )


@stored_step
def _earlier_places(shards: DataFrame) -> DataFrame:
    n_seeds = shards.agg(F.sum("n_seeds")).first()[0] or 0
    n_buckets = max(
        n_seeds // BUCKET_OCCURRENCES + 1,
        shards.sparkSession.sparkContext.defaultParallelism,
    )
    requests = map_single_rows(
        shards,
        partial(_ask, n_buckets=n_buckets),
        "shard long, bucket int, at binary, block binary",
    )
    responses = map_groups(
        requests, "bucket", _answer, "shard long, block binary", batch_rows=1
    )
    return (
        responses.repartition("shard")
        .groupBy("shard")
        .agg(F.collect_list("block").alias("answers"))
    )


def _ask(shard: pa.RecordBatch, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Emit one lookup request per bucket: a ``block`` of the shard's first occurrences, with their indices in ``at``."""
    occurrences = unpack_binary_array(shard["occurrences"], OCCURRENCE_DTYPE)[0]
    indices = np.flatnonzero(
        _find_earliest_occurrences(occurrences)[:, 1] == np.arange(len(occurrences))
    ).astype(np.int32)
    buckets = (occurrences["seed"][indices] % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    indices, buckets = indices[order], buckets[order]
    starts = find_run_starts(buckets)
    yield pa.record_batch(
        {
            "shard": np.repeat(shard["shard"].to_numpy(), len(starts)),
            "bucket": buckets[starts].astype(np.int32),
            "at": _pack_record_blocks(indices, starts),
            "block": _pack_record_blocks(occurrences.take(indices), starts),
        }
    )


def _answer(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Resolve a bucket's lookup requests, emitting per shard the first locations that differ from the requested ones.

    Each occurrence has two result slots: one for a match by seed, and one for a match by seed and context.
    """
    occurrences, block_sizes = unpack_binary_array(bucket["block"], OCCURRENCE_DTYPE)
    earliest = _find_earliest_occurrences(occurrences)
    duplicate_idx, match_type = np.nonzero(
        earliest != np.arange(len(occurrences))[:, None]
    )
    results = np.empty(len(duplicate_idx), _LOOKUP_RESULT_DTYPE)
    results["slot"] = (
        2 * unpack_binary_array(bucket["at"], np.int32)[0][duplicate_idx] + match_type
    )
    results["place"] = occurrences.take(earliest[duplicate_idx, match_type])["place"]
    shard_ids = np.repeat(bucket["shard"].to_numpy(), block_sizes)[duplicate_idx]
    starts = find_run_starts(shard_ids)
    yield pa.record_batch(
        {"shard": shard_ids[starts], "block": _pack_record_blocks(results, starts)}
    )


def _pack_record_blocks(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    return to_binary_array(
        records.view(np.uint8), records.itemsize * np.diff(starts, append=len(records))
    )


def _find_earliest_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """For each occurrence, return the indices of the first in corpus order with its seed, and with its seed and context."""
    ids = occurrences["place"]["id"]
    digests = occurrences["place"]["digest"]
    starts = find_run_starts(ids, digests)
    doc_order = np.lexsort((digests[starts], ids[starts]))
    order = expand_ranges(
        starts[doc_order], np.diff(starts, append=len(ids))[doc_order]
    )
    first_by_seed = _first_occurrence_indices(occurrences["seed"][order])
    first_by_context = _first_occurrence_indices(
        (2 * first_by_seed + occurrences["has_context"][order]) << 32
        | occurrences["context"][order]
    )
    earliest = np.empty((len(order), 2), np.intp)
    earliest[order, 0], earliest[order, 1] = (
        order[first_by_seed],
        order[first_by_context],
    )
    return earliest


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first_indices
