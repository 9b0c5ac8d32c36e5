"""A cubic grid over Earth-centred (ECEF) coordinates, with a bounding box for the points in each cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo

POINT_COLUMNS = ["lng", "lat"]
AXES = ["x", "y", "z"]


def add_ecef_coordinates(points: DataFrame) -> DataFrame:
    """Add each point's ECEF coordinates ``x``, ``y`` and ``z`` in metres."""
    return points.withColumns(dict(zip(AXES, geo.to_ecef())))


def cube_key(side_m: float) -> Column:
    """Return the key of the grid cube with side ``side_m`` that contains the row's ECEF coordinates."""
    return F.expr(
        f"struct({', '.join(f'floor({axis} / {side_m}D) AS {axis}' for axis in AXES)})"
    )


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for a cube's bounding ``box`` and a representative point's ``lng`` and ``lat``."""
    box = F.expr(
        f"struct({', '.join(f'min({axis}) AS low_{axis}, max({axis}) AS high_{axis}' for axis in AXES)})"
    )
    return [
        box.alias("box"),
        *[F.min(F.struct(*POINT_COLUMNS))[name].alias(name) for name in POINT_COLUMNS],
    ]


def min_distance_to_box() -> Column:
    """Return a lower bound on the Euclidean distance from the row's position to any point in ``box``."""
    return _euclidean_norm(
        "greatest(box.low_{axis} - {axis}, {axis} - box.high_{axis}, 0D)"
    )


def max_distance_to_box() -> Column:
    """Return an upper bound on the Euclidean distance from the row's position to any point in ``box``."""
    return _euclidean_norm(
        "greatest({axis} - box.low_{axis}, box.high_{axis} - {axis})"
    )


def _euclidean_norm(component_template: str) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({component_template.format(axis=axis)}, 2)' for axis in AXES)})"
    )
