"""Geospatial expressions. A point is ``struct<lng:double,lat:double>`` in degrees; string arguments are column names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth in metres.
EARTH_RADIUS_M = 6_371_008.8


def is_valid_coordinate(lng: str = "lng", lat: str = "lat") -> Column:
    """Check whether longitude and latitude are within their valid ranges; null if one is missing.

    Spark orders NaN above every number, so the range check also rejects NaN.
    """
    return F.expr(
        f"{lng} >= -180D AND {lng} <= 180D AND {lat} >= -90D AND {lat} <= 90D"
    )


def valid_point() -> Column:
    """Build a point from the ``lng`` and ``lat`` columns; null if they are invalid."""
    return F.when(is_valid_coordinate(), F.struct("lng", "lat"))


def geom_sort_key() -> Column:
    """Return a sort key for ``geom``: latitude then longitude for valid points, otherwise null."""
    return F.when(
        is_valid_coordinate("geom.lng", "geom.lat"), F.struct("geom.lat", "geom.lng")
    )


def distance_m(lng_a: str, lat_a: str, lng_b: str, lat_b: str) -> Column:
    """Return the great-circle (haversine) distance in metres; null if any coordinate is null."""
    sin_half_dlat = f"sin(radians({lat_b} - {lat_a}) / 2)"
    sin_half_dlng = f"sin(radians({lng_b} - {lng_a}) / 2)"
    haversine = f"pow({sin_half_dlat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_half_dlng}, 2)"
    arc_m = f"2 * {EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D)))"
    return F.expr(f"if(isnull({lng_a} + {lat_a} + {lng_b} + {lat_b}), NULL, {arc_m})")


def to_ecef() -> list[Column]:
    """Return Earth-centred (ECEF) x, y and z in metres, which are continuous across the antimeridian and poles."""
    unit_vector = (
        "cos(radians(lat)) * cos(radians(lng))",
        "cos(radians(lat)) * sin(radians(lng))",
        "sin(radians(lat))",
    )
    return [F.expr(f"{EARTH_RADIUS_M}D * {component}") for component in unit_vector]


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the chord length between the corresponding ECEF positions."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def grid_index(degrees: Column, cell_degrees: float) -> Column:
    """Return the index of the grid cell that contains a coordinate; west and south edges are inclusive.

    Rounding to whole microdegrees keeps a boundary value such as 126.07 in the correct cell, even
    though its floating-point representation is slightly smaller.
    """
    cell_microdegrees = round(cell_degrees * 1_000_000)
    if cell_microdegrees < 1:
        raise ValueError("A grid cell must be at least one millionth of a degree wide.")
    return F.floor(F.round(degrees * 1_000_000) / cell_microdegrees)
