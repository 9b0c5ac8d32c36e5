"""Population, place and spending aggregates for administrative districts and trade areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.mart.enrichment import add_calendar
from footfall.operators.day_rows import sum_day_rows, explode_day_rows
from footfall.operators.joins import salted_join
from footfall.operators.polygons import point_in_polygon_join
from footfall.session import materialize
from footfall.staging.hourly import build_area_days
from footfall.staging.places import get_place_points, get_place_ratings
from footfall.staging.population import get_area_centres


def map_areas_to_districts(districts: DataFrame, areas: DataFrame) -> DataFrame:
    """Map each area to the districts containing its centre, materialized so the spatial join runs only once."""
    district_areas = point_in_polygon_join(
        districts.select("district_id", "kind", "ring"), get_area_centres(areas)
    )
    return materialize(
        district_areas.select("district_id", "kind", "area_id"), "district-areas"
    )


def aggregate_district_hours(series: DataFrame, district_areas: DataFrame) -> DataFrame:
    """Aggregate ``population`` and ``n_areas`` per district and hour. An area counts in every district containing it."""
    district_area_days = salted_join(
        district_areas, build_area_days(series), ["area_id"]
    )
    hourly = explode_day_rows(
        sum_day_rows(
            district_area_days,
            ["district_id", "kind"],
            "population",
            count_as="n_areas",
        ),
        "population",
    )
    return hourly.select(
        "district_id", "base_date", "base_hour", "kind", "population", "n_areas"
    )


def compute_day_type_patterns(
    district_hours: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute mean population per district, day type and hour, with the ratio to weekdays and a peak-hour flag."""
    hourly_means = (
        add_calendar(district_hours, holidays)
        .groupBy("district_id", "day_type", "base_hour")
        .agg(F.count("*").alias("n_days"), F.avg("population").alias("mean_population"))
        .repartition("district_id")
    )
    weekday_mean = F.max(
        F.when(F.col("day_type") == "weekday", F.col("mean_population"))
    )
    peak_window = Window.partitionBy("district_id", "day_type").orderBy(
        F.desc("mean_population"), "base_hour"
    )
    return hourly_means.withColumns(
        {
            "weekday_ratio": F.try_divide(
                "mean_population",
                weekday_mean.over(Window.partitionBy("district_id", "base_hour")),
            ),
            "is_peak": F.row_number().over(peak_window) == 1,
        }
    )


def build_district_profiles(
    districts: DataFrame,
    places: DataFrame,
    series: DataFrame,
    areas: DataFrame,
    spend: DataFrame,
) -> DataFrame:
    """Build one row per district with its place count, mean rating, mean population, peak hour and card spending."""
    place_stats = (
        point_in_polygon_join(
            districts.select("district_id", "ring"), get_place_points(places)
        )
        .select("district_id", "place_id")
        .distinct()
        .join(get_place_ratings(places), "place_id")
        .groupBy("district_id")
        .agg(F.count("*").alias("n_places"), F.avg("rating").alias("mean_rating"))
    )
    district_areas = map_areas_to_districts(districts, areas)
    population_stats = (
        aggregate_district_hours(series, district_areas)
        .groupBy("district_id", "base_hour")
        .agg(F.sum("population").alias("total"), F.count("*").alias("n"))
        .groupBy("district_id")
        .agg(
            (F.sum("total") / F.sum("n")).alias("mean_population"),
            F.max_by(
                "base_hour", F.struct(F.col("total") / F.col("n"), -F.col("base_hour"))
            ).alias("peak_hour"),
        )
    )
    total_amount = F.sum("amount_won").alias("amount_won")
    district_spend = (
        spend.groupBy("area_id")
        .agg(total_amount)
        .join(district_areas, "area_id")
        .groupBy("district_id")
        .agg(total_amount)
    )
    return (
        districts.select("district_id")
        .join(place_stats, "district_id", "left")
        .join(population_stats, "district_id", "left")
        .join(district_spend, "district_id", "left")
        .fillna({"n_places": 0})
    )
