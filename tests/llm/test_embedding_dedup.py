import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.embedding_dedup import embedding_classes, quantise, find_similar_pairs
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    reference_component_ids,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(rng, count, dimensions):
    centroids = rng.normal(size=(5, dimensions))
    return centroids[rng.integers(5, size=count)] + rng.normal(
        scale=0.15, size=(count, dimensions)
    )


def is_near_duplicate(left_row, right_row):
    (_, left, left_label), (_, right, right_label) = left_row, right_row
    if (
        left_label is None
        or left_label != right_label
        or not left
        or not right
        or len(left) != len(right)
    ):
        return False
    if not all(
        value is not None and math.isfinite(value) for value in left + right
    ) or not (any(left) and any(right)):
        return False
    return (
        np.dot(np.array(left) / math.hypot(*left), np.array(right) / math.hypot(*right))
        >= 0.98
    )


@pytest.mark.parametrize("block_rows", [4_096, 16])
def test_classes_match_all_pairs_reference(spark, block_rows):
    vectors = make_clustered_vectors(np.random.default_rng(4), 180, 16).tolist()
    rows = [(i, vector, i % 3 // 2) for i, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None, *vectors[0][1:]],
        vectors[0][:8],
    ]
    rows += [
        (200 + i, vector, 0)
        for i, vector in enumerate(edge_cases + edge_cases + [vectors[3]] * 20)
    ]
    rows += [
        (300, [1e300 * value for value in vectors[0]], 0),
        (301, [1e-300 * value for value in vectors[0]], 0),
    ]
    rows += [
        rows[1],
        (None, vectors[4], 0),
        (None, None, None),
        (302, vectors[0], None),
        (303, vectors[0], None),
    ]

    adjacency = [
        [
            i != j and is_near_duplicate(left_row, right_row)
            for j, right_row in enumerate(rows)
        ]
        for i, left_row in enumerate(rows)
    ]
    ids = [row[0] for row in rows]
    component_ids = reference_component_ids(ids, lambda i, j: adjacency[i][j])
    expected = [
        (
            vec_id,
            sum(edges),
            component_id,
            vec_id is not None and vec_id == component_id,
        )
        for vec_id, edges, component_id in zip(ids, adjacency, component_ids)
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in (*CONFLICTING_COLUMNS, "digest", "node")}
    )
    assert collect_row_counts(
        embedding_classes(embeddings_df, block_rows=block_rows)
    ) == Counter(expected)


@pytest.mark.parametrize("dimensions", [2, 64, 1_500])
def test_quantised_search_matches_exact_cosine_similarity(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = make_clustered_vectors(rng, 300, dimensions) * rng.lognormal(
        size=dimensions
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = find_similar_pairs(quantise(vectors), quantise(vectors), 0.98)
    assert np.array_equal(pairs, np.nonzero(unit_vectors @ unit_vectors.T >= 0.98))


def test_cosine_threshold_is_inclusive():
    vectors = quantise(np.array([[1.0, 0.0], [4.0, 3.0]]))
    assert len(find_similar_pairs(vectors, vectors, 0.8)[0]) == 4
    assert len(find_similar_pairs(vectors, vectors, math.nextafter(0.8, 1))[0]) == 2


def test_empty_input_returns_empty_result(spark):
    assert embedding_classes(spark.createDataFrame([], SCHEMA)).isEmpty()
