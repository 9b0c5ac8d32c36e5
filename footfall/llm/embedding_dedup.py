"""Near-duplicate detection for embeddings, using tiled int8 matrix products with rigorous error bounds.

A unit vector u is stored as a scale times int8 codes, with a quantisation error of known norm e(u).
The dot product of two quantised vectors is then within e(u) + e(v) + e(u) e(v) of their cosine similarity.
Pairs that this bound puts clearly below or above the threshold are decided by the integer product;
only the rest are recomputed in double precision. The result matches an exact all-pairs comparison.

Exact duplicates are collapsed first. The distinct vectors of a label are hash-partitioned into blocks,
and each pair of blocks forms a tile handled by one task, so a label of any size is distributed across the
cluster. A tile emits link counts and a spanning forest, never pairs. The cost is quadratic in the number
of distinct vectors per label, so use fine-grained labels, such as cluster ids, for a large corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.classes import union_components, with_class_first
from footfall.operators.joins import lookup_join
from footfall.session import materialize, stored_step

_CHUNK_ROWS = 128
_RECHECK_COMPONENTS = 1 << 20

# Safety margin, far larger than anything double-precision rounding can add to the quantisation error.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Vectors with their int8 codes. ``errors`` is the L2 distance from ``codes * scales`` to each unit vector."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def take(self, indices: np.ndarray) -> QuantisedVectors:
        """Return the vectors at the given indices."""
        return self._make(field[indices] for field in self)


@stored_step
def embedding_classes(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = 4_096
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes rows of ``vec_id``, ``embedding`` and ``label``, and returns ``n_links``, ``component_id`` and
    ``kept`` for each. Two vectors are linked if they have the same non-null label, the same dimension
    and a cosine similarity of at least ``threshold``. A vector that is null, empty or all zeros, or that
    contains a null or non-finite element, has no links. Every row counts as a vector, so duplicate rows
    are linked to each other.

    ``component_id`` is the smallest id in the connected component. ``kept`` is true if that is the row's
    own id, and always false for a null id. Other columns are ignored, and empty input gives empty output.
    """
    if threshold > 1:
        raise ValueError("A cosine threshold cannot exceed 1.")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("low"),
        F.xxhash64("embedding", "label").alias("high"),
    )
    hashed = vectors.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )

    distinct = hashed.dropna(subset="digest").groupBy("digest", "label", "embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n_rows")
    )
    distinct = materialize(
        distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )
    tile_links = materialize(
        _compare_tiles(distinct, threshold, block_rows), "tile-links"
    )
    nodes = distinct.select("node", "digest", "first", "n_rows")
    nodes = nodes.join(
        tile_links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    components = with_class_first(nodes, tile_links.select("node", "root"))

    valid_df = lookup_join(
        hashed.select("vec_id", "digest").dropna(subset="digest"),
        components,
        ["digest"],
    )
    invalid_df = hashed.filter(F.col("digest").isNull()).select(
        "vec_id", F.col("vec_id").alias("class_first")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id",
        (F.zeroifnull("linked") + F.zeroifnull(F.col("n_rows") - 1)).alias("n_links"),
        F.col("class_first").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("class_first"), F.lit(False)).alias("kept"),
    )


def _compare_tiles(distinct: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``linked`` row count and component ``root`` in that tile."""
    group_cols = ["label", "dimensions"]
    vectors = distinct.select(
        "node",
        "embedding",
        "label",
        F.size("embedding").alias("dimensions"),
        F.col("n_rows").alias("copies"),
    )
    group_sizes = materialize(
        vectors.groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1"),
        "labels",
    )
    n_blocks = F.ceil(F.col("n_rows") / block_rows)
    replicated = lookup_join(vectors, group_sizes, group_cols).select(
        *vectors.columns,
        F.pmod(F.xxhash64("embedding"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner"),
    )
    tiles = replicated.withColumn(
        "tile",
        F.struct(
            *group_cols, F.sort_array(F.array("block", "partner")).alias("blocks")
        ),
    )
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them.
    n_partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.select("tile", "block", "node", "copies", "embedding").repartition(
        n_partitions, "tile"
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _cluster_tile(tile, threshold), "node long, root long, linked long"
    )


def _cluster_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = quantise(
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left_block, right_block = tile["tile"][0]["blocks"].as_py()
    left = np.flatnonzero(block_ids == left_block)
    right = np.flatnonzero(block_ids == right_block)

    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for start in range(0, len(left), _CHUNK_ROWS):
        rows = left[start : start + _CHUNK_ROWS]
        columns = right[start:] if left_block == right_block else right
        row_idx, col_idx = find_similar_pairs(
            vectors.take(rows), vectors.take(columns), threshold
        )
        unique_pairs = row_idx < col_idx if left_block == right_block else slice(None)
        src = rows[row_idx[unique_pairs]]
        dst = columns[col_idx[unique_pairs]]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = union_components(roots, src, dst)
    return pa.table(
        {"node": nodes, "root": nodes[roots], "linked": link_counts}
    ).filter(link_counts > 0)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise finite, non-zero vectors to int8, first scaling them by a power of two so squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = (
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(vectors, norms, codes, scales, errors)


def find_similar_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` indices of all pairs with a cosine similarity of at least ``threshold``."""
    dimensions = left.codes.shape[1]
    # BLAS has no integer matmul, but a float matmul of the codes is exact as long as every sum fits in the mantissa.
    dtype = np.float32 if dimensions * 127**2 < 2**24 else np.float64
    estimates = (left.codes.astype(dtype) @ right.codes.astype(dtype).T) * np.outer(
        left.scales, right.scales
    )
    error_bounds = np.outer(1 + left.errors, 1 + right.errors) - 1
    row_idx, col_idx = np.nonzero(estimates + error_bounds >= threshold)

    is_similar = (
        estimates[row_idx, col_idx] - error_bounds[row_idx, col_idx] >= threshold
    )
    borderline = np.flatnonzero(~is_similar)
    for chunk in np.array_split(
        borderline, 1 + len(borderline) * dimensions // _RECHECK_COMPONENTS
    ):
        left_idx = row_idx[chunk]
        right_idx = col_idx[chunk]
        dot_products = np.einsum(
            "ij,ij->i", left.vectors[left_idx], right.vectors[right_idx]
        )
        is_similar[chunk] = (
            dot_products / (left.norms[left_idx] * right.norms[right_idx]) >= threshold
        )
    return row_idx[is_similar], col_idx[is_similar]
