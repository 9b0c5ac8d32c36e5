"""Area-level analytics: demographics, card spending, station ridership and hourly conditions."""

from __future__ import annotations

from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import LOCAL_ZONE, split_hour_number, floor_hour_number
from footfall.functions.measures import safe_corr, population_count, divide_if_positive
from footfall.mart.enrichment import deduplicate_ridership
from footfall.mart.nearby import RADIUS_M
from footfall.operators.day_rows import (
    DAY_KEYS,
    aggregate_to_day_rows,
    sum_day_rows,
    explode_day_rows,
)
from footfall.operators.joins import salted_join, union_all
from footfall.operators.picking import max_row_per_key
from footfall.operators.proximity import join_within_radius
from footfall.sources.schemas import AGE_COUNTS, SEX_COUNTS
from footfall.staging.hourly import AREA_HOUR_KEYS, build_area_days
from footfall.staging.population import get_area_centres

DIMENSIONS = {"sex": SEX_COUNTS, "age": AGE_COUNTS}


def compute_demographic_shares(population: DataFrame) -> DataFrame:
    """Compute ``people`` and ``share`` for each sex and age band, per area and hour of day.

    A row contributes to a dimension only if all of that dimension's bands are non-null and
    non-negative, so the shares sum to one. Duplicate rows are counted once.
    """
    is_complete = {
        name: reduce(and_, [F.col(band) >= 0 for band in bands])
        for name, bands in DIMENSIONS.items()
    }
    dimension_bands = [
        (dimension, band) for dimension, bands in DIMENSIONS.items() for band in bands
    ]
    band_totals = (
        population.filter(
            F.isnotnull("area_id")
            & F.isnotnull("base_hour")
            & reduce(or_, is_complete.values())
        )
        .distinct()
        .groupBy("area_id", "base_hour")
        .agg(
            *[
                F.sum(F.when(is_complete[dimension], F.col(band))).alias(band)
                for dimension, band in dimension_bands
            ]
        )
    )

    def build_band_struct(dimension: str, band: str) -> Column:
        share = F.try_divide(band, reduce(add, map(F.col, DIMENSIONS[dimension])))
        label_cols = F.lit(dimension).alias("dimension"), F.lit(band).alias("band")
        return F.struct(*label_cols, F.col(band).alias("people"), share.alias("share"))

    unpivoted_bands = F.inline(
        F.array(*[build_band_struct(*pair) for pair in dimension_bands])
    )
    return band_totals.select("area_id", "base_hour", unpivoted_bands).filter(
        F.isnotnull("people")
    )


def compute_spend_correlation(series: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly population and card spending, per area and category.

    Only hours present in both inputs are used. The correlation is null if either series is constant.
    """
    return (
        spend.filter("category IS NOT NULL AND amount_won IS NOT NULL")
        .groupBy(*AREA_HOUR_KEYS, "category")
        .agg(F.sum("amount_won").alias("spend"))
        .join(series, list(AREA_HOUR_KEYS))
        .groupBy("area_id", "category")
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("spend").alias("amount_won"),
            safe_corr("population", "spend").alias("correlation"),
        )
    )


def build_station_profiles(
    ridership: DataFrame,
    series: DataFrame,
    areas: DataFrame,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Compare mean ridership with the population of nearby areas, per station and hour of day."""
    station_locations = ridership.select(
        "station_id", "geom.lng", "geom.lat"
    ).distinct()
    station_areas = (
        join_within_radius(station_locations, get_area_centres(areas), radius_m)
        .select("station_id", "area_id")
        .distinct()
    )
    nearby_population = sum_day_rows(
        salted_join(station_areas, build_area_days(series), ["area_id"]),
        ["station_id"],
        "population",
    )
    station_riders = aggregate_to_day_rows(
        deduplicate_ridership(ridership), ["station_id"], "riders"
    )
    riders_when_observed = F.sum(F.when(F.isnotnull("population"), F.col("riders")))
    return (
        explode_day_rows(
            station_riders.join(nearby_population, ["station_id", *DAY_KEYS], "left"),
            "riders",
        )
        .groupBy("station_id", "base_hour")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("riders").alias("mean_riders"),
            F.count("population").alias("n_days_observed"),
            F.avg("population").alias("mean_population"),
            divide_if_positive(riders_when_observed, F.sum("population")).alias(
                "riders_per_person"
            ),
        )
    )


def build_hourly_conditions(
    city: DataFrame, snapshots: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Combine real-time population with the city feed's weather, traffic and payments, per area and local hour.

    Each poll re-sends the current state, so reports are first deduplicated to the latest per hour for each
    road, business category, the weather and the population count. Speeds are then averaged and payments summed.
    """
    population_reports = snapshots.withColumns(
        {
            "section": F.lit("population"),
            "start_time": F.col("base_time"),
            "population": population_count(),
        }
    ).filter("population IS NOT NULL")
    reports = (
        union_all([city.filter("section != 'events'"), population_reports])
        .dropna(subset=["area_id", "start_time"])
        .withColumns(split_hour_number(floor_hour_number(F.col("start_time"), zone)))
        .withColumn("subject", F.when(F.col("section") != "weather", F.col("label")))
    )
    order_cols = [
        "start_time",
        "response_id",
        "position",
        "label",
        "measure",
        "population",
    ]

    def get_section_value(section: str, column: str = "measure") -> Column:
        return F.when(F.col("section") == section, F.col(column))

    return (
        max_row_per_key(reports, [*AREA_HOUR_KEYS, "section", "subject"], order_cols)
        .groupBy(*AREA_HOUR_KEYS)
        .agg(
            F.max("population").alias("population"),
            F.max(get_section_value("weather", "label")).alias("weather"),
            F.max(get_section_value("weather")).alias("temperature_c"),
            F.avg(get_section_value("traffic")).alias("mean_speed_kmh"),
            F.sum(get_section_value("commerce")).alias("payments"),
        )
    )
