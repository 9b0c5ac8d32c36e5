"""The index with data quality rules applied: one row per place and one valid count per area and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import population_count
from footfall.mart.nearby import PLACE_KEYS, RADIUS_M
from footfall.mart.popularity import score, overwrite_index
from footfall.operators.day_rows import sum_day_rows
from footfall.operators.joins import broadcast_if_small
from footfall.operators.proximity import join_series_within_radius
from footfall.session import materialize, scratch_scope, run_concurrently
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse
from footfall.staging.hourly import build_area_days, build_area_series
from footfall.staging.places import get_latest_locations, has_valid_point
from footfall.staging.population import get_area_centres


def get_latest_place_locations(places: DataFrame) -> DataFrame:
    """Return one row per place, with the name and point of its latest row that has a location."""
    return get_latest_locations(places, "display_name").withColumnRenamed(
        "display_name", "place_name"
    )


def compute_clean_nearby_days(
    places: DataFrame,
    population: DataFrame,
    areas: DataFrame,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Compute day rows of ``population_nearby`` and ``n_areas`` without double-counting duplicate input rows."""
    area_days = build_area_days(build_area_series(population)).join(
        get_area_centres(areas), "area_id"
    )
    in_range = join_series_within_radius(
        get_latest_place_locations(places), area_days, radius_m
    )
    days = sum_day_rows(in_range, PLACE_KEYS, "population", count_as="n_areas")
    return days.withColumnRenamed("population", "population_nearby")


def unusable_places(places: DataFrame) -> DataFrame:
    """Return the master rows rejected from the clean index, each with a ``reason``."""
    reason = F.when(F.isnull("place_id"), "no_place_id").when(
        ~has_valid_point(), "no_valid_point"
    )
    return places.withColumn("reason", reason).filter(F.isnotnull("reason"))


def unusable_population(population: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the population rows rejected from the clean index, each with a ``reason``.

    The rows are joined only to the list of areas without a centre, which is usually small enough to
    broadcast and so avoids a shuffle.
    """
    area_ids = population.select("area_id").distinct()
    unmatched_areas = materialize(
        area_ids.join(get_area_centres(areas), "area_id", "left_anti"),
        "areas-without-centre",
    )
    reason = (
        F.when(F.isnull("area_id"), "no_area_id")
        .when(F.isnull("base_date") | F.isnull("base_hour"), "no_hour")
        .when(population_count().isNull(), "no_count")
        .when(population_count() < 0, "negative_count")
        .when(F.col("is_adrift"), "no_area_centre")
    )
    flagged = population.join(
        broadcast_if_small(unmatched_areas).withColumn("is_adrift", F.lit(True)),
        "area_id",
        "left",
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .drop("is_adrift")
    )


@scratch_scope()
def build_clean_mart(
    warehouse: Warehouse,
    places: DataFrame,
    population: DataFrame,
    areas: DataFrame,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Quarantine unusable rows, overwrite the clean index table and return the stored table."""
    mart = warehouse.table(tables.CLEAN_POPULARITY)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(tables.UNUSABLE_PLACES).replace(
            unusable_places(places)
        ),
        lambda: warehouse.table(tables.UNUSABLE_POPULATION).replace(
            unusable_population(population, areas)
        ),
        lambda: overwrite_index(
            mart, score(compute_clean_nearby_days(places, population, areas, radius_m))
        ),
    )
    return mart.read()
