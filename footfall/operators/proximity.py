"""Great-circle distance joins, implemented as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.operators.joins import SaltingConfig, salted_join
from footfall.session import materialize

_AXES = ("_x", "_y", "_z")
_CELL_KEYS = [f"_cell{axis}" for axis in _AXES]

# Keeps a pair at exactly the radius inside the searched cells despite floating-point error.
MARGIN_M = 0.001


def join_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    join_keys: Sequence[str] = (),
    slicing: SaltingConfig = SaltingConfig(),
) -> DataFrame:
    """Join each row of ``centres`` to every row of ``points`` at most ``radius_m`` away.

    Both sides need ``lng`` and ``lat``; invalid coordinates match nothing. Rows must also match on
    ``join_keys``, and the sides must share no other column names. The result has the columns of
    both, the centre's coordinates as ``centre_lng`` and ``centre_lat``, and ``distance_m``.

    Rows are bucketed into cubic cells twice as wide as the radius, in Earth-centred (ECEF)
    coordinates, so the antimeridian and the poles need no special case. A chord is never longer
    than its arc, so the search sphere around a centre spans at most two cells along each axis. Each
    centre is replicated to those eight cells while each point maps to one, so no duplicate pairs
    arise and ``points`` can be the large side. Skewed cells with many centres or pairs are salted.
    """
    if radius_m < 0:
        raise ValueError("The radius must not be negative.")
    is_valid = geo.is_valid_coordinate()
    ecef_cols = dict(zip(_AXES, geo.to_ecef()))
    centres, points = (
        df.filter(is_valid).withColumns(ecef_cols) for df in (centres, points)
    )

    cell_size_m = 2 * (radius_m + MARGIN_M)
    point_cells = points.selectExpr(
        "*", *[f"floor({axis} / {cell_size_m}D) AS _cell{axis}" for axis in _AXES]
    )
    search_cell_exprs = [
        f"floor({axis} / {cell_size_m}D - 0.5D) + getbit(_corner, {bit}) AS _cell{axis}"
        for bit, axis in enumerate(_AXES)
    ]
    centre_cells = (
        centres.selectExpr("*", "explode(sequence(0, 7)) AS _corner")
        .selectExpr("* EXCEPT (_corner)", *search_cell_exprs)
        .withColumnsRenamed({name: f"centre_{name}" for name in ("lng", "lat", *_AXES)})
    )

    # Filter on chord length first, so only pairs near the radius boundary need the trigonometric check.
    chord = F.expr(
        f"sqrt({' + '.join(f'({a} - centre_{a}) * ({a} - centre_{a})' for a in _AXES)})"
    )
    distance = geo.distance_m("centre_lng", "centre_lat", "lng", "lat")
    max_chord_m = geo.arc_to_chord_m(radius_m)
    return (
        salted_join(centre_cells, point_cells, [*join_keys, *_CELL_KEYS], slicing)
        .filter(
            (chord <= max_chord_m + MARGIN_M)
            & ((chord < max_chord_m - MARGIN_M) | (distance <= radius_m))
        )
        .drop(*_CELL_KEYS, *_AXES, *[f"centre_{axis}" for axis in _AXES])
        .withColumn("distance_m", distance)
    )


def join_series_within_radius(
    centres: DataFrame, series: DataFrame, radius_m: float, lazy: bool = False
) -> DataFrame:
    """Join each row of ``centres`` to every row of ``series`` in range, where each point has many rows.

    The spatial join runs once on the distinct points, so its cost doesn't grow with their history.
    The series rows are then attached with a salted equi-join. The result has the series' coordinates.
    The series and the centre-point pairs are both reused, so they are materialized unless ``lazy`` is set.
    """

    def materialize_unless_lazy(df: DataFrame, label: str) -> DataFrame:
        return df if lazy else materialize(df, label)

    valid_series = materialize_unless_lazy(
        series.filter(geo.is_valid_coordinate()), "point-series"
    )
    pairs = join_within_radius(
        centres, valid_series.select("lng", "lat").distinct(), radius_m
    )
    return salted_join(
        materialize_unless_lazy(pairs.select(*centres.columns), "point-links"),
        valid_series,
        ["lng", "lat"],
    )
