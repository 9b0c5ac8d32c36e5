"""Aggregate the population within a radius of each place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.functions.measures import population_count
from footfall.operators.day_rows import (
    DAY_KEYS,
    aggregate_to_day_rows,
    per_hour,
    explode_day_rows,
)
from footfall.operators.joins import union_all
from footfall.operators.proximity import join_series_within_radius, join_within_radius
from footfall.staging.places import with_point_coordinates

RADIUS_M = 500.0
NEARBY_VIEW = "v_place_population_500m"

PLACE_KEYS = ("place_id", "place_name")
PLACE_HOUR_KEYS = (*PLACE_KEYS, "base_date", "base_hour")


def distinct_place_locations(places: DataFrame) -> DataFrame:
    """Return each distinct id, name and point in the master, with its row count as ``copies``."""
    place_points = with_point_coordinates(places).withColumnRenamed(
        "display_name", "place_name"
    )
    return place_points.groupBy(*PLACE_KEYS, "lng", "lat").agg(
        F.count("*").alias("copies")
    )


def distinct_area_locations(population: DataFrame) -> DataFrame:
    """Return each distinct area and point in the population rows, with its row count as ``n_rows``."""
    return population.groupBy("area_id", "geom.lng", "geom.lat").agg(
        F.count("*").alias("n_rows")
    )


def valid_entity_locations(places: DataFrame, population: DataFrame) -> DataFrame:
    """Return the valid points of each ``entity`` (place or area), with the row count per point as ``n_rows``."""
    locations = (
        distinct_place_locations(places).selectExpr(
            "'place' AS entity",
            "place_id AS entity_id",
            "lng",
            "lat",
            "copies AS n_rows",
        ),
        distinct_area_locations(population).selectExpr(
            "'area' AS entity", "area_id AS entity_id", "lng", "lat", "n_rows"
        ),
    )
    valid_locations = union_all(locations).filter(geo.is_valid_coordinate())
    return valid_locations.groupBy("entity", "entity_id", "lng", "lat").agg(
        F.sum("n_rows").alias("n_rows")
    )


def find_areas_in_range(
    places: DataFrame, population: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Return the minimum ``distance_m`` and the number of row pairs (``n_pairs``) per place and area in range.

    Both sides are reduced to distinct points first, so pairs are counted by multiplication without being materialized.
    """
    return (
        join_within_radius(
            distinct_place_locations(places),
            distinct_area_locations(population),
            radius_m,
        )
        .groupBy("place_id", "area_id")
        .agg(
            F.min("distance_m").alias("distance_m"),
            F.sum(F.col("copies") * F.col("n_rows")).alias("n_pairs"),
        )
    )


def nearby_days(
    places: DataFrame,
    population: DataFrame,
    radius_m: float = RADIUS_M,
    lazy: bool = False,
) -> DataFrame:
    """Compute day rows of ``population_nearby``, the sum of all population counts in range of a place.

    An area counts in full for every place in range. All snapshots, sources and duplicate rows on either
    side are summed, and null counts are treated as zero. The fact table is pre-aggregated per point and
    day within each task, so even the busiest area enters the join with one row per day. With ``lazy``,
    which views require, no jobs are triggered and the result depends on no scratch table.
    """
    counts = F.coalesce(population_count(), F.lit(0)).alias("people")
    point_counts = population.select(
        "geom.lng", "geom.lat", "base_date", "base_hour", counts
    )
    return (
        join_series_within_radius(
            distinct_place_locations(places),
            aggregate_to_day_rows(point_counts, ["lng", "lat"], "people"),
            radius_m,
            lazy,
        )
        .groupBy(*PLACE_KEYS, *DAY_KEYS)
        .agg(per_hour("sum(people[{hour}] * copies)").alias("population_nearby"))
    )


def explode_nearby_hours(days: DataFrame) -> DataFrame:
    """Explode nearby day rows into hourly rows. Hours with no rows in range are omitted, not zero-filled."""
    return explode_day_rows(days, "population_nearby").withColumnRenamed(
        "population_nearby", "population_500m"
    )


def create_nearby_view(days: DataFrame) -> DataFrame:
    """Register the output of :func:`explode_nearby_hours` as a temporary view and return the view."""
    explode_nearby_hours(days).createOrReplaceTempView(NEARBY_VIEW)
    return days.sparkSession.table(NEARBY_VIEW)
