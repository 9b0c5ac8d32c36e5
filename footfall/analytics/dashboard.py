"""Dashboard queries over the index: typical crowding, rankings, filters, map markers and crowded periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import split_hour_number, to_hour_number
from footfall.functions.measures import band
from footfall.operators.joins import union_all
from footfall.operators.picking import top_k_per_key
from footfall.staging.places import get_latest_locations, get_place_types

# Congestion band labels, and the lower index bound of each band after the first.
CONGESTION_BANDS = ("low", "moderate", "high", "very_high")
CONGESTION_THRESHOLDS = (25, 50, 75)


@dataclass(frozen=True)
class DashboardFilters:
    """Optional dashboard filters. Ranges are inclusive, and null values never match an active filter."""

    dates: tuple[date, date] | None = None
    hours: tuple[int, int] | None = None
    name_parts: Sequence[str] | None = None
    weekdays: Sequence[str] | None = None
    bands: Sequence[str] | None = None

    def condition(self) -> Column:
        """Return a predicate that is true for rows matching all active filters."""
        predicates = [F.lit(True)]
        if self.dates is not None:
            predicates.append(F.col("base_date").between(*self.dates))
        if self.hours is not None:
            predicates.append(F.col("base_hour").between(*self.hours))
        if self.name_parts is not None:
            predicates.append(
                reduce(
                    or_,
                    [F.col("place_name").contains(part) for part in self.name_parts],
                    F.lit(False),
                )
            )
        if self.weekdays is not None:
            predicates.append(F.col("day_of_week").isin(list(self.weekdays)))
        if self.bands is not None:
            predicates.append(F.col("band").isin(list(self.bands)))
        return reduce(and_, predicates)


def apply_dashboard_filters(
    mart: DataFrame, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Add the congestion ``band`` column and return the index rows that match the filters."""
    return mart.withColumn(
        "band", band(F.col("popularity_index"), CONGESTION_THRESHOLDS, CONGESTION_BANDS)
    ).filter(filters.condition())


def filter_scored_hours(mart: DataFrame) -> DataFrame:
    """Drop rows with a missing place id, date, hour or popularity index."""
    return mart.dropna(
        subset=["place_id", "base_date", "base_hour", "popularity_index"]
    )


def compute_typical_crowding(mart: DataFrame) -> DataFrame:
    """Compute each place's mean index at the ``hour``, ``weekday`` and ``weekday_hour`` grains."""
    group_cols = ("place_id", "day_of_week", "base_hour")
    aggregated = (
        filter_scored_hours(mart)
        .groupingSets(
            [group_cols, ("place_id", "day_of_week"), ("place_id", "base_hour")],
            *group_cols,
        )
        .agg(
            F.count("*").alias("n_rows"), F.avg("popularity_index").alias("mean_index")
        )
    )
    grain = (
        F.when(F.isnull("day_of_week"), "hour")
        .when(F.isnull("base_hour"), "weekday")
        .otherwise("weekday_hour")
    )
    return aggregated.select(
        "place_id",
        grain.alias("grain"),
        "day_of_week",
        "base_hour",
        "n_rows",
        "mean_index",
    )


def rank_busiest_places(mart: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` places by mean population for each hour of day, per type and overall (null type)."""
    hourly_means = (
        mart.dropna(subset=["place_id", "base_hour"])
        .groupBy("place_id", "base_hour")
        .agg(F.avg("population_nearby").alias("mean_population"))
    )
    place_types = get_place_types(places)
    ranking_groups = union_all([place_types, place_types.select("place_id").distinct()])
    candidates = hourly_means.join(ranking_groups, "place_id", "left")
    order_cols = [F.desc("mean_population"), F.asc("place_id")]
    ranked = top_k_per_key(
        candidates, ["place_type", "base_hour"], order_cols, k, rank="ranking"
    )
    return ranked.select(
        "place_type", "base_hour", "ranking", "place_id", "mean_population"
    )


def build_map_markers(
    mart: DataFrame, places: DataFrame, day: date, hour: int
) -> DataFrame:
    """Return each place's latest index row as of a local date and hour, with its coordinates and rating."""
    base_date = F.col("base_date")
    base_hour = F.col("base_hour")
    output_cols = (
        "place_name",
        "base_date",
        "base_hour",
        "population_nearby",
        "popularity_index",
    )
    sort_key = F.struct(-to_hour_number(), F.isnull("place_name"), *output_cols)
    latest_rows = (
        mart.dropna(subset=["place_id", "base_date", "base_hour"])
        .filter((base_date < day) | ((base_date == day) & (base_hour <= hour)))
        .groupBy("place_id")
        .agg(F.min(sort_key).alias("row"))
    )
    markers = latest_rows.join(get_latest_locations(places, "rating"), "place_id")
    return markers.select(
        "place_id", *[f"row.{name}" for name in output_cols], "lng", "lat", "rating"
    )


def find_crowded_periods(
    mart: DataFrame, min_index: float = CONGESTION_THRESHOLDS[-1]
) -> DataFrame:
    """Find periods of consecutive hours where a place's index is at least ``min_index``, keyed by start hour.

    Uses gaps-and-islands, so a missing hour ends a period. The window input is one row per place and crowded hour.
    """
    crowded_hours = (
        filter_scored_hours(mart)
        .filter(F.col("popularity_index") >= min_index)
        .groupBy("place_id", to_hour_number().alias("hour"))
        .agg(
            F.max("popularity_index").alias("index"),
            F.max("population_nearby").alias("population"),
        )
    )
    period_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("place_id").orderBy("hour")
    )
    return (
        crowded_hours.withColumn("spell", period_id)
        .groupBy("place_id", "spell")
        .agg(
            *[
                value.alias(name)
                for name, value in split_hour_number(F.min("hour")).items()
            ],
            F.count("*").alias("n_hours"),
            F.max("index").alias("highest_index"),
            F.avg("population").alias("mean_population"),
        )
        .drop("spell")
    )
