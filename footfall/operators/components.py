"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize, stored_step


@stored_step
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Nodes that are their own root are omitted.
    Every step is a min aggregation and a join, so adjacency lists are never collected into a single row.
    """
    src, dst = (F.col(name) for name in edges.columns)
    links = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        links = materialize(links.distinct(), "components")
        if _has_converged(links):
            return links
        links = _small_star(_large_star(links))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_by_root = _min_neighbours(links).withColumnRenamed("node", "root")
    return links.join(min_by_root, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return links.join(_min_neighbours(links), "node").select(
        new_source.alias("node"), F.col("smallest").alias("root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node that points to a root has no other edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_to_root)"
    )
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("points_to_root") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
