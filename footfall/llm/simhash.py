"""Near-duplicate document detection with SimHash and a pivot distance table.

The table holds the Hamming distances from every distinct fingerprint to 66 fixed fingerprints, the
pivots. By the triangle inequality, the difference between two rows in any coordinate is a lower bound
on the distance between their fingerprints. This prunes pairs, and only the remaining candidates are
compared bit by bit.

The table also provides the blocking keys. The pivots lie on two random walks, each step of which flips
two bits that the walk has not flipped before. The change in a row's distance over a step depends only
on those two bits, so fingerprints within d bits have equal deltas on all but at most d steps. The steps
of the first walk are divided into groups, and a bucket (``cell``) holds the rows that match outside d
wildcard (``free``) groups. A skewed bucket is split by halving its wildcard groups. No matching pair is
missed, and each task processes only a few buckets.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import map_groups, apply_text_udf
from footfall.llm.classes import union_components, with_class_first
from footfall.llm.documents import (
    document_id,
    document_key,
    get_unique_column_name,
    exclude_documents,
)
from footfall.llm.seeds import filter_duplicate_keys
from footfall.operators.joins import broadcast_if_small, lookup_join, union_all
from footfall.session import materialize, stored_step

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_STEPS = 32
_WALKS = 2


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the ``text`` column: the bits set in over half of its shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null text and text without words have the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return apply_text_udf(compute_fingerprints, "long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts
    have the fingerprint 0 and are clustered like any other. Duplicate rows are preserved, and a cluster with
    only null ids has a null ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    members = _class_members(docs, shingle_words, max_distance)
    return members.select(
        document_id("doc").alias("doc_id"),
        "fingerprint",
        document_id("class_first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the smallest id, preserving all columns.

    Null ids sort last, ties are broken by the smaller text hash, and only one copy of a duplicate row is kept.
    """
    members = _class_members(docs, shingle_words, max_distance)
    is_first = F.col("doc") == F.col("class_first")
    representatives = exclude_documents(docs, members.filter(~is_first))
    tied_keys = materialize(
        members.filter(is_first).groupBy("doc").count().filter("count > 1"), "tied"
    )
    if tied_keys.isEmpty():
        return representatives
    key_col = get_unique_column_name(docs, "key")
    rank_col = get_unique_column_name(docs, "rank")
    tied_rows = docs.withColumn(key_col, document_key()).join(
        broadcast_if_small(tied_keys.select(F.col("doc").alias(key_col))), key_col
    )
    ranked = tied_rows.withColumn(rank_col, F.to_json(F.struct("*")))
    ranked = ranked.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return exclude_documents(representatives, tied_keys).union(
        ranked.filter(F.col(rank_col) == 1).drop(key_col, rank_col)
    )


@stored_step
def _class_members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Deduplicate the fingerprints, cluster them, and join the cluster assignments back to the documents."""
    members = materialize(
        docs.select(document_key(), simhash(shingle_words).alias("node")),
        "fingerprints",
    )
    nodes = members.groupBy("node").agg(
        F.min("doc").alias("first"), F.count("*").alias("n_rows")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    clusters = with_class_first(
        nodes, find_near_duplicate_edges(nodes.select("node"), max_distance)
    )
    return lookup_join(members, clusters, ["node"]).select(
        "doc", F.col("node").alias("fingerprint"), "class_first"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = 1_000,
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a single column of distinct longs. Buckets with more than ``max_bucket_rows``
    rows are split, which affects performance but not the components.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be between 0 and 7.")
    n_groups = max(4, 1 << max_distance.bit_length())
    rows = _compute_pivot_distances(fingerprints.toDF("fingerprint")).withColumn(
        "free", F.explode(_index_combinations(n_groups, max_distance))
    )
    buckets = []
    while True:
        members = materialize(
            filter_duplicate_keys(
                rows.withColumn("cell", _bucket_hash(n_groups)), "cell"
            ),
            "cells",
        )
        needs_split = (F.col("n_rows") > max_bucket_rows) & F.lit(n_groups < _STEPS)
        buckets.append(
            members.filter(~needs_split).select("cell", "fingerprint", "distances")
        )
        if members.filter(needs_split).isEmpty():
            break
        rows = (
            members.filter(needs_split)
            .drop("cell", "n_rows")
            .withColumn("free", _half_group_combinations(max_distance))
            .distinct()
        )
        n_groups *= 2
    find_edges = partial(_find_edges_in_buckets, max_distance=max_distance)
    return map_groups(
        union_all(buckets), "cell", find_edges, "a long, b long", batch_rows=50_000
    )


def generate_pivots() -> list[int]:
    """Return the pivots as signed longs, taken from seeded walks from a random point to its bitwise complement."""
    rng = random.Random(_HASH_SEED)
    pivots = []
    for _ in range(_WALKS):
        bits = rng.sample(range(64), 64)
        pivots.append(rng.getrandbits(64))
        for bit_a, bit_b in zip(bits[::2], bits[1::2]):
            pivots.append(pivots[-1] ^ (1 << bit_a) ^ (1 << bit_b))
    return np.array(pivots, np.uint64).view(np.int64).tolist()


def _compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add the ``distances`` to all pivots and ``steps``, their deltas along the first walk packed into two bits each."""
    distances = F.transform(
        F.lit(generate_pivots()),
        lambda pivot: F.bit_count(pivot.bitwiseXOR(F.col("fingerprint"))),
    )
    steps = F.expr(
        f"""aggregate(sequence(0, {_STEPS - 1}), 0L, (packed, step) ->
            packed | shiftleft((distances[step + 1] - distances[step] + 2) div 2, 2 * step))"""
    )
    distance_table = fingerprints.withColumn(
        "distances", distances.cast("array<tinyint>")
    ).withColumn("steps", steps)
    return materialize(distance_table, "pivot-table")


def _index_combinations(n: int, k: int) -> Column:
    return F.array(
        *(
            F.lit(list(indices)).cast("array<int>")
            for indices in combinations(range(n), k)
        )
    )


def _bucket_hash(n_groups: int) -> Column:
    """Hash the steps outside the wildcard groups. A collision only adds candidate pairs that are filtered out later."""
    group_bits = 2 * _STEPS // n_groups
    masked_steps = F.expr(
        f"aggregate(free, steps, (rest, g) -> rest & ~shiftleft({2**group_bits - 1}L, {group_bits} * g))"
    )
    return F.xxhash64(F.lit(n_groups), "free", masked_steps)


def _half_group_combinations(k: int) -> Column:
    """Split each wildcard group in half and explode into every combination of ``k`` halves."""
    halves = F.flatten(
        F.transform("free", lambda group: F.array(2 * group, 2 * group + 1))
    )
    return F.explode(
        F.transform(
            _index_combinations(2 * k, k),
            lambda indices: F.transform(indices, lambda i: halves[i]),
        )
    )


def _find_edges_in_buckets(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Sweep each bucket by first pivot distance, prune pairs using all pivots, and verify the remaining candidates."""
    distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
    order = np.lexsort((distances[:, 0], batch["cell"].to_numpy()))
    distances, buckets, fingerprints = (
        distances[order],
        batch["cell"].to_numpy()[order],
        batch["fingerprint"].to_numpy()[order],
    )

    def iter_matching_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(batch))
        for offset in count(1):
            rows = rows[rows + offset < len(batch)]
            rows = rows[
                (buckets[rows + offset] == buckets[rows])
                & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
            ]
            if not len(rows):
                return
            candidates = rows[
                np.abs(distances[rows + offset] - distances[rows]).max(axis=1)
                <= max_distance
            ]
            hamming_distances = np.bitwise_count(
                (fingerprints[candidates + offset] ^ fingerprints[candidates]).view(
                    np.uint64
                )
            )
            matches = candidates[hamming_distances <= max_distance]
            yield matches, matches + offset

    roots = fingerprints[
        reduce(
            lambda parents, pairs: union_components(parents, *pairs),
            iter_matching_pairs(),
            np.arange(len(batch)),
        )
    ]
    yield pa.record_batch(
        {"a": fingerprints[roots != fingerprints], "b": roots[roots != fingerprints]}
    )
