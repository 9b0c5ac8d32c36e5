"""Point-in-polygon spatial join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.operators.joins import salted_join

_CELL_KEYS = ["_cell_size", "_column", "_row"]

# Approximate maximum number of cells along each axis of a polygon's bounding box.
_CELLS_ACROSS = 8

# Cell sizes are powers of two from this many degrees up to 64, so there are at most 21 of them.
_MIN_CELL_SIZE = 2.0**-14


def point_in_polygon_join(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Join each polygon (a ``ring`` of vertices) to the points (``lng``, ``lat``) it contains.

    Containment uses the even-odd rule, treating edges as straight lines in degrees. A point on a
    boundary belongs to the polygon to its east, or to its north on an east-west boundary, so
    adjacent polygons never share a point. A ring that is null, has fewer than three vertices or has
    an invalid vertex matches nothing. The result has the columns of both sides except ``ring``.

    Each polygon is indexed on a grid whose cell size scales with its extent, so a large polygon
    produces no more rows than a small one. A cell stores only the edges that overlap its latitude
    range. Each point probes one cell per cell size in use.
    """
    bounded_polygons = _add_bounding_box(polygons)
    cell_sizes = bounded_polygons.agg(F.collect_set("_cell_size")).scalar()
    point_cells = (
        points.filter(geo.is_valid_coordinate())
        .withColumn("_sizes", cell_sizes)
        .withColumn("_cell_size", F.explode_outer("_sizes"))
        .withColumns(
            {"_column": _cell_index(F.col("lng")), "_row": _cell_index(F.col("lat"))}
        )
        .drop("_sizes")
    )
    attribute_cols = [name for name in polygons.columns if name != "ring"]
    polygon_cells = _explode_to_cells(bounded_polygons).select(
        *attribute_cols, "_edges", *_CELL_KEYS
    )
    crossing_count = F.size(F.filter("_edges", _crosses_east_of_point))
    return (
        salted_join(point_cells, polygon_cells, _CELL_KEYS)
        .filter(crossing_count.bitwiseAND(1) == 1)
        .select(*attribute_cols, *points.columns)
    )


def _add_bounding_box(polygons: DataFrame) -> DataFrame:
    """Drop invalid polygons and add the bounding box and cell size. Valid corners imply valid vertices."""
    west = F.array_min("ring.lng")
    east = F.array_max("ring.lng")
    south = F.array_min("ring.lat")
    north = F.array_max("ring.lat")
    target_cell_size = F.greatest(
        (east - west) / _CELLS_ACROSS,
        (north - south) / _CELLS_ACROSS,
        F.lit(_MIN_CELL_SIZE),
    )
    return (
        polygons.filter(
            "size(ring) >= 3 AND forall(ring, vertex -> isnotnull(vertex.lng + vertex.lat))"
        )
        .withColumns({"_west": west, "_east": east, "_south": south, "_north": north})
        .filter(
            geo.is_valid_coordinate("_west", "_south")
            & geo.is_valid_coordinate("_east", "_north")
        )
        .withColumn("_cell_size", F.pow(2.0, F.ceil(F.log2(target_cell_size))))
    )


def _explode_to_cells(bounded_polygons: DataFrame) -> DataFrame:
    """Explode each bounding box to one row per cell, with the edges that overlap the cell's grid row."""

    def build_edge(start: Column, end: Column) -> Column:
        # Put the south endpoint first so adjacent polygons compute an identical crossing for a shared edge.
        northward, southward = (
            F.struct(a.alias("south"), b.alias("north"))
            for a, b in ((start, end), (end, start))
        )
        return F.when(start["lat"] <= end["lat"], northward).otherwise(southward)

    def overlaps_grid_row(edge: Column) -> Column:
        return F.col("_row").between(
            _cell_index(edge["south"]["lat"]), _cell_index(edge["north"]["lat"])
        )

    next_vertices = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    return (
        bounded_polygons.withColumn(
            "_edges", F.zip_with("ring", next_vertices, build_edge)
        )
        .withColumn(
            "_row",
            F.explode(
                F.sequence(_cell_index(F.col("_south")), _cell_index(F.col("_north")))
            ),
        )
        .withColumn("_edges", F.filter("_edges", overlaps_grid_row))
        .withColumn(
            "_column",
            F.explode(
                F.sequence(_cell_index(F.col("_west")), _cell_index(F.col("_east")))
            ),
        )
    )


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / F.col("_cell_size"))


def _crosses_east_of_point(edge: Column) -> Column:
    lng = F.col("lng")
    lat = F.col("lat")
    south = edge["south"]
    north = edge["north"]
    lng_offset = F.try_divide(
        (lat - south["lat"]) * (north["lng"] - south["lng"]),
        north["lat"] - south["lat"],
    )
    return (
        (south["lat"] <= lat) & (lat < north["lat"]) & (lng < south["lng"] + lng_offset)
    )
