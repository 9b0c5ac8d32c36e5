"""Aggregate population onto a spatial grid and cluster adjacent busy cells into zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.geo import grid_index
from footfall.operators.components import connected_components
from footfall.session import materialize
from footfall.staging.population import get_area_centres

CELL_DEGREES = 0.01
CELL_COLUMNS = ("cell_x", "cell_y")


def aggregate_cell_hours(
    series: DataFrame, areas: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Aggregate ``population`` and ``n_areas`` per grid cell and hour, assigning each area by its centre."""
    area_cells = get_area_centres(areas).select(
        "area_id",
        grid_index(F.col("lng"), cell_degrees).alias("cell_x"),
        grid_index(F.col("lat"), cell_degrees).alias("cell_y"),
    )
    return (
        series.join(area_cells, "area_id")
        .groupBy(*CELL_COLUMNS, "base_date", "base_hour")
        .agg(F.sum("population").alias("population"), F.count("*").alias("n_areas"))
    )


def find_busy_zones(cell_hours: DataFrame, min_population: float = 1_000) -> DataFrame:
    """Group adjacent cells with a mean population of at least ``min_population`` into zones.

    Diagonal neighbours count as adjacent. ``zone_x`` and ``zone_y`` identify a zone by its minimum cell coordinates.
    """
    cell_means = cell_hours.groupBy(*CELL_COLUMNS).agg(
        F.avg("population").alias("mean_population")
    )
    busy_cells = materialize(
        _with_strip_id(cell_means.filter(F.col("mean_population") >= min_population)),
        "busy-cells",
    )

    east_neighbours = busy_cells.select(
        (F.col("cell_x") + 1).alias("cell_x"),
        F.explode(F.sequence(F.col("cell_y") - 1, F.col("cell_y") + 1)).alias("cell_y"),
        F.col("strip").alias("western_strip"),
    )
    components = connected_components(
        busy_cells.join(east_neighbours, list(CELL_COLUMNS)).select(
            "strip", "western_strip"
        )
    )
    zone_id = F.coalesce("root", "strip")
    zoned_cells = busy_cells.join(
        components.withColumnRenamed("node", "strip"), "strip", "left"
    ).select(
        *CELL_COLUMNS,
        "mean_population",
        zone_id["cell_x"].alias("zone_x"),
        zone_id["cell_y"].alias("zone_y"),
    )
    zone_totals = zoned_cells.groupBy("zone_x", "zone_y").agg(
        F.count("*").alias("zone_cells"),
        F.sum("mean_population").alias("zone_population"),
    )
    return zoned_cells.join(zone_totals, ["zone_x", "zone_y"]).select(
        *zoned_cells.columns, "zone_cells", "zone_population"
    )


def _with_strip_id(busy_cells: DataFrame) -> DataFrame:
    """Label each contiguous north-south ``strip`` with its first cell, so connected components runs on strips.

    Each window partition is a single grid column, so its size is bounded by the latitude range.
    """
    grid_column_window = Window.partitionBy("cell_x").orderBy("cell_y")
    is_strip_start = (
        ~F.lag("cell_y").over(grid_column_window).eqNullSafe(F.col("cell_y") - 1)
    )
    with_strip_starts = busy_cells.withColumn(
        "strip", F.when(is_strip_start, F.struct(*CELL_COLUMNS))
    )
    return with_strip_starts.withColumn(
        "strip", F.last("strip", ignorenulls=True).over(grid_column_window)
    )
