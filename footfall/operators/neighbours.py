"""Neighbour counts and edges within a set of points, without enumerating all pairs in dense regions.

Both operators use a cube's bounding box in place of its points wherever the result stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.operators.cubes import (
    AXES,
    POINT_COLUMNS,
    cube_key,
    max_distance_to_box,
    min_distance_to_box,
    bounding_box_aggregates,
    add_ecef_coordinates,
)
from footfall.operators.joins import SaltingConfig, salted_join, union_all
from footfall.operators.picking import max_row_per_key
from footfall.operators.proximity import MARGIN_M, join_within_radius
from footfall.session import materialize

# A cube with a side of half the radius is dense if it contains more points than this.
DENSE_CUBE_THRESHOLD = 256

# Each level divides a cube's side by this factor, so a surface patch splits into about its square in cubes.
_CUBE_SUBDIVISIONS = 4


def count_neighbours(
    points: DataFrame,
    labels: DataFrame,
    radius_m: float,
    dense_threshold: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Return, per ``id`` and ``label``, the number ``n`` of other ids with that label within the radius.

    ``points`` must hold distinct, valid ``id``, ``lng`` and ``lat`` rows, and ``labels`` distinct ``id``
    and ``label`` rows. Null is a valid label. Two ids are neighbours if any of their points are in range.

    An id's home is its point in the densest cube. Home-to-home neighbours are counted by summing weights.
    Only pairs that are in range solely through a non-home point are enumerated, then deduplicated.
    """
    side_m = radius_m / 2 + MARGIN_M
    points = materialize(_add_home_points(points, side_m), "neighbour-points")
    is_home = F.struct(*POINT_COLUMNS) == F.col("home")

    # The densest cube determines how many grid levels are worthwhile. None are needed if no cube is dense.
    max_density = points.agg(F.max("crowding")).first()[0] or 0
    n_levels = (
        max(1, math.floor(math.log(max_density, _CUBE_SUBDIVISIONS**2)))
        if max_density > dense_threshold
        else 0
    )
    salting = (
        SaltingConfig(
            dense_threshold, 4 * points.sparkSession.sparkContext.defaultParallelism
        )
        if n_levels
        else SaltingConfig()
    )

    home_points = points.filter(is_home)
    labelled_homes = home_points.join(labels, "id")
    weights = labelled_homes.groupBy(*POINT_COLUMNS, *AXES, "crowding", "label").agg(
        F.count("*").alias("n")
    )
    cube_sides = [side_m / _CUBE_SUBDIVISIONS**level for level in range(n_levels)]
    weight_sums = _sum_weights_within_radius(
        home_points.select(*POINT_COLUMNS, *AXES).distinct(),
        weights,
        radius_m,
        cube_sides,
        salting,
    )

    non_home_pairs = _find_non_home_neighbours(
        points, points.filter(~is_home), radius_m, side_m
    )
    partial_counts = [
        home_points.join(weight_sums, POINT_COLUMNS).select("id", "label", "n"),
        labelled_homes.select("id", "label", F.lit(-1).alias("n")),
        non_home_pairs.join(labels.withColumnRenamed("id", "other"), "other").select(
            "id", "label", F.lit(1).alias("n")
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("id", "label")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def build_neighbour_edges(
    points: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, ``other`` edges with the same connected components as all pairs within the radius.

    Points must match on the ``same`` columns. Cubes are small enough that all their points are
    neighbours, so each point is linked only to the cube's smallest id. Two cubes are linked if any
    point in one is within range of any point in the other. The edge count therefore grows linearly.
    """
    if radius_m <= MARGIN_M:
        raise ValueError("The radius must be positive.")
    side_m = (geo.arc_to_chord_m(radius_m) - MARGIN_M) / math.sqrt(3)
    cube_keys = [*same, "cube"]
    indexed_points = materialize(
        add_ecef_coordinates(points).withColumn("cube", cube_key(side_m)),
        "linked-points",
    )
    cubes = materialize(
        indexed_points.groupBy(*cube_keys).agg(
            F.min("id").alias("other"), *bounding_box_aggregates()
        ),
        "linked-cubes",
    )
    intra_cube_edges = indexed_points.join(cubes.select(*cube_keys, "other"), cube_keys)

    probes = intra_cube_edges.select(
        *same, F.col("other").alias("id"), *POINT_COLUMNS, *AXES
    ).distinct()
    inter_cube_edges = _find_cubes_in_range(
        probes, cubes, indexed_points, cube_keys, radius_m, same
    ).filter("id > other")
    return intra_cube_edges.select("id", "other").unionByName(
        inter_cube_edges.select("id", "other")
    )


def _add_home_points(points: DataFrame, side_m: float) -> DataFrame:
    """Add ECEF coordinates, the point count of each point's cube as ``crowding``, and each id's ``home`` point."""
    indexed_points = add_ecef_coordinates(points).withColumn("cube", cube_key(side_m))
    indexed_points = indexed_points.join(
        indexed_points.groupBy("cube").agg(F.count("*").alias("crowding")), "cube"
    ).drop("cube")
    home_points = max_row_per_key(
        indexed_points, ["id"], ["crowding", *POINT_COLUMNS]
    ).select("id", F.struct(*POINT_COLUMNS).alias("home"))
    return indexed_points.join(home_points, "id")


def _find_non_home_neighbours(
    points: DataFrame, non_home_points: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    """Return neighbour pairs ``id``, ``other``, in both directions, whose home points are out of range."""
    cube_keys = ["other", "other_home", "cube"]
    members = non_home_points.select(
        "id", "home", cube_key(side_m), *POINT_COLUMNS, *AXES
    ).toDF(*cube_keys, *POINT_COLUMNS, *AXES)
    return (
        _find_cubes_in_range(
            points,
            members.groupBy(*cube_keys).agg(*bounding_box_aggregates()),
            members,
            cube_keys,
            radius_m,
        )
        .filter(_point_distance_m("home", "other_home") > radius_m)
        .selectExpr("stack(2, id, other, other, id) AS (id, other)")
        .distinct()
    )


def _find_cubes_in_range(
    probes: DataFrame,
    cubes: DataFrame,
    members: DataFrame,
    cube_keys: Sequence[str],
    radius_m: float,
    same: Sequence[str] = (),
) -> DataFrame:
    """Pair each probe point with the cubes that have at least one member within the radius.

    ``cubes`` must include bounding boxes, and a cube's diagonal must not exceed the radius. The semi
    join stops at the first member in range, so even a dense cube yields one row per probe.
    """
    candidates = join_within_radius(
        cubes, probes, 2 * (radius_m + MARGIN_M), same
    ).filter(min_distance_to_box() <= radius_m + MARGIN_M)
    cube_members = members.select(
        F.struct(*cube_keys).alias("holder"), F.struct(*POINT_COLUMNS).alias("member")
    ).distinct()
    in_range = geo.distance_m(*POINT_COLUMNS, "member.lng", "member.lat") <= radius_m
    return candidates.join(
        cube_members, (F.struct(*cube_keys) == F.col("holder")) & in_range, "left_semi"
    )


def _sum_weights_within_radius(
    probes: DataFrame,
    weights: DataFrame,
    radius_m: float,
    cube_sides: Sequence[float],
    salting: SaltingConfig,
) -> DataFrame:
    """Sum the weights ``n`` within the radius, per probe point and label."""
    is_dense = F.col("crowding") > _CUBE_SUBDIVISIONS**2 if cube_sides else F.lit(False)
    match_dfs = [
        join_within_radius(
            weights.filter(~is_dense).select(*POINT_COLUMNS, "label", "n"),
            probes,
            radius_m,
            slicing=salting,
        )
    ]
    if cube_sides:
        match_dfs += _sum_weights_in_dense_cubes(
            probes,
            materialize(weights.filter(is_dense), "crowds"),
            radius_m,
            cube_sides,
            salting,
        )
    matches = union_all(df.select(*POINT_COLUMNS, "label", "n") for df in match_dfs)
    return matches.groupBy(*POINT_COLUMNS, "label").agg(F.sum("n").alias("n"))


def _sum_weights_in_dense_cubes(
    probes: DataFrame,
    dense_weights: DataFrame,
    radius_m: float,
    cube_sides: Sequence[float],
    salting: SaltingConfig,
) -> Iterator[DataFrame]:
    """Traverse the grid from coarse to fine, subdividing only cubes on the boundary of a probe's search radius.

    A cube entirely within the radius contributes its pre-aggregated totals. The work per probe is
    then proportional to the boundary length and grows with the square root of the point count.
    """
    chord_m = geo.arc_to_chord_m(radius_m)
    boundary_cubes = None
    for side_m in cube_sides:
        members = dense_weights.withColumn("cube", cube_key(side_m))
        if boundary_cubes is None:
            candidates = join_within_radius(
                members.groupBy("cube").agg(*bounding_box_aggregates()),
                probes,
                radius_m + 2 * side_m,
                slicing=salting,
            )
        else:
            child_cubes = (
                members.groupBy(
                    cube_key(side_m * _CUBE_SUBDIVISIONS).alias("parent"), "cube"
                )
                .agg(*bounding_box_aggregates())
                .drop(*POINT_COLUMNS)
            )
            candidates = salted_join(
                boundary_cubes.withColumnRenamed("cube", "parent"),
                child_cubes,
                ["parent"],
                salting,
            )
        is_inside = (max_distance_to_box() <= chord_m - MARGIN_M).alias("inside")
        in_range_df = candidates.filter(min_distance_to_box() <= chord_m + MARGIN_M)
        overlapping_cubes = materialize(
            in_range_df.select(*POINT_COLUMNS, *AXES, "cube", is_inside),
            "reached-cubes",
        )
        cube_totals = members.groupBy("cube", "label").agg(F.sum("n").alias("n"))
        yield salted_join(
            overlapping_cubes.filter("inside").select(*POINT_COLUMNS, "cube"),
            cube_totals,
            ["cube"],
            salting,
        )
        boundary_cubes = overlapping_cubes.filter("NOT inside").drop("inside")

    leaf_points = members.select(
        "cube", "label", "n", F.struct(*POINT_COLUMNS).alias("member")
    )
    pairs = salted_join(
        boundary_cubes.select(*POINT_COLUMNS, "cube"), leaf_points, ["cube"], salting
    ).withColumn("probe", F.struct(*POINT_COLUMNS))
    yield pairs.filter(_point_distance_m("probe", "member") <= radius_m)


def _point_distance_m(point_col: str, other_col: str) -> Column:
    return geo.distance_m(
        *[f"{name}.{axis}" for name in (point_col, other_col) for axis in POINT_COLUMNS]
    )
