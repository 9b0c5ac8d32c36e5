"""Group near duplicates into equivalence classes using the connected components of their links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.joins import lookup_join
from footfall.session import materialize, stored_step


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked indices into a union-find forest where ``roots`` maps each index to its component's minimum.

    A task emits this forest instead of its links, which limits its output to one row per node.
    """
    while True:
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return roots
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


@stored_step
def with_class_first(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``class_first``, the minimum ``first`` in each ``node``'s connected component under ``links``."""
    nodes_with_root = nodes.join(
        connected_components(links), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    nodes_with_root = materialize(nodes_with_root, "rooted")
    classes = nodes_with_root.groupBy("root").agg(
        F.min("first").alias("class_first"), F.count("*").alias("n_rows")
    )
    classes = materialize(classes.filter("n_rows > 1"), "classes")
    members = lookup_join(
        nodes_with_root.select("root", F.struct(*nodes.columns).alias("member")),
        classes,
        ["root"],
        "left",
    )
    return members.select(
        "member.*", F.coalesce("class_first", "member.first").alias("class_first")
    )
