"""Plans for dashboards and analysts. Given a ``warehouse`` folder, they read its stored index table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import (
    areas,
    dashboard,
    districts,
    effects,
    grid,
    opening_hours,
    publishing,
)
from footfall.mart.enrichment import add_weather
from footfall.mart.popularity import build_index_rows, score
from footfall.plans.defaults import (
    MAP_DAY,
    MAP_HOUR,
    WEEKEND_OUTING_FILTERS,
    open_inputs_and_warehouse,
)
from footfall.plans.views import (
    load_event_spans,
    load_index,
    load_nearby_days,
    load_enriched_scores,
)
from footfall.session import materialize, scratch_scope
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.staging.city import stage_city_context
from footfall.staging.events import get_latest_events
from footfall.staging.hourly import build_area_series
from footfall.staging.population import parse_snapshots


def popular_times(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each place's typical crowding by hour of day, by weekday and by both."""
    return dashboard.compute_typical_crowding(
        load_index(Inputs(spark, tables_dir), warehouse)
    )


def place_comparison(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, k: int = 10
) -> DataFrame:
    """Rank the busiest places for each hour of day, overall and within each place type."""
    inputs = Inputs(spark, tables_dir)
    return dashboard.rank_busiest_places(
        load_index(inputs, warehouse), inputs.places, k
    )


def dashboard_slice(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    filters: dashboard.DashboardFilters = WEEKEND_OUTING_FILTERS,
) -> DataFrame:
    """Return index rows with a congestion band, filtered by date, hour, place name, weekday and band."""
    filtered = dashboard.apply_dashboard_filters(
        load_index(Inputs(spark, tables_dir), warehouse), filters
    )
    display_cols = ("day_of_week", "population_nearby", "popularity_index", "band")
    return filtered.select(
        "place_id", "place_name", "base_date", "base_hour", *display_cols
    )


def map_layer(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    day: date = MAP_DAY,
    hour: int = MAP_HOUR,
) -> DataFrame:
    """Build one map marker per place, with its position, rating and latest index as of the given time."""
    inputs = Inputs(spark, tables_dir)
    return dashboard.build_map_markers(
        load_index(inputs, warehouse), inputs.places, day, hour
    )


def crowding_episodes(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    min_index: float = dashboard.CONGESTION_THRESHOLDS[-1],
) -> DataFrame:
    """List each place's continuous periods of high crowding, with their start, duration and peak."""
    return dashboard.find_crowded_periods(
        load_index(Inputs(spark, tables_dir), warehouse), min_index
    )


def opening_hours_crowding(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each place's crowding while open and closed, to reveal traffic outside its opening hours."""
    inputs = Inputs(spark, tables_dir)
    return opening_hours.compute_crowding_by_open_status(
        load_index(inputs, warehouse), inputs.places
    )


def best_visit_hours(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find each place's quietest and busiest open hour for each day of the week."""
    inputs = Inputs(spark, tables_dir)
    return opening_hours.find_quietest_open_hours(
        load_index(inputs, warehouse), inputs.places
    )


def factor_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how each place's crowding deviates from its baseline by day type, weather and events."""
    return effects.compute_place_effects(
        build_index_rows(load_enriched_scores(Inputs(spark, tables_dir)))
    )


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the effect of rain, snow and temperature on crowding for each place type."""
    inputs = Inputs(spark, tables_dir)
    with_weather = build_index_rows(
        add_weather(score(load_nearby_days(inputs)), inputs.places, inputs.weather)
    )
    return effects.compute_weather_effects(with_weather, inputs.places)


def event_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each event's uplift in nearby population against comparable hours without events."""
    inputs = Inputs(spark, tables_dir)
    series = build_area_series(inputs.population)
    return effects.compute_event_effects(
        get_latest_events(inputs.listings),
        load_event_spans(inputs),
        series,
        inputs.areas,
    )


def demographic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of each sex and age band in each area, by hour of day."""
    return areas.compute_demographic_shares(Inputs(spark, tables_dir).population)


def sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate hourly population with card spending per area and business category."""
    inputs = Inputs(spark, tables_dir)
    return areas.compute_spend_correlation(
        build_area_series(inputs.population), inputs.spend
    )


def area_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine each area's hourly real-time population with its weather, road speed and card payments."""
    calls = Inputs(spark, tables_dir).calls
    return areas.build_hourly_conditions(
        stage_city_context(calls), parse_snapshots(calls)
    )


def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare subway stations by ridership and surrounding population for each hour of day."""
    inputs = Inputs(spark, tables_dir)
    return areas.build_station_profiles(
        inputs.ridership, build_area_series(inputs.population), inputs.areas
    )


def grid_population(
    spark: SparkSession, tables_dir: str, cell_degrees: float = grid.CELL_DEGREES
) -> DataFrame:
    """Sum the population per map grid cell and hour."""
    inputs = Inputs(spark, tables_dir)
    return grid.aggregate_cell_hours(
        build_area_series(inputs.population), inputs.areas, cell_degrees
    )


def hotspot_zones(
    spark: SparkSession, tables_dir: str, min_population: float = 1_000.0
) -> DataFrame:
    """Find hotspot zones by merging adjacent grid cells with a high mean population."""
    return grid.find_busy_zones(grid_population(spark, tables_dir), min_population)


def district_population(
    spark: SparkSession, tables_dir: str, kind: str | None = None
) -> DataFrame:
    """Sum the population per district and hour, optionally for one kind of district only."""
    inputs = Inputs(spark, tables_dir)
    polygons = (
        inputs.districts.filter(F.col("kind") == kind) if kind else inputs.districts
    )
    return districts.aggregate_district_hours(
        build_area_series(inputs.population),
        districts.map_areas_to_districts(polygons, inputs.areas),
    )


def district_day_patterns(
    spark: SparkSession, tables_dir: str, kind: str = "admin"
) -> DataFrame:
    """Compare each administrative district's hourly population profile on weekdays, weekends and holidays."""
    return districts.compute_day_type_patterns(
        district_population(spark, tables_dir, kind), Inputs(spark, tables_dir).holidays
    )


def trade_area_profile(
    spark: SparkSession, tables_dir: str, kind: str = "trade"
) -> DataFrame:
    """Compare trade areas by their places, ratings, population, peak hour and card spending."""
    inputs = Inputs(spark, tables_dir)
    polygons = inputs.districts.filter(F.col("kind") == kind)
    series = build_area_series(inputs.population)
    return districts.build_district_profiles(
        polygons, inputs.places, series, inputs.areas, inputs.spend
    )


@scratch_scope()
def dashboard_publish(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    day: date = MAP_DAY,
    hour: int = MAP_HOUR,
    threshold: int = 10,
) -> DataFrame:
    """Publish the map, grid, district and demographic datasets, with small counts suppressed."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    index = load_index(
        inputs,
        warehouse.folder if warehouse.table(tables.POPULARITY).is_loaded() else None,
    )
    series = materialize(build_area_series(inputs.population), "area-series")
    publishing.publish_datasets(
        warehouse,
        dashboard.build_map_markers(index, inputs.places, day, hour),
        grid.aggregate_cell_hours(series, inputs.areas),
        districts.aggregate_district_hours(
            series, districts.map_areas_to_districts(inputs.districts, inputs.areas)
        ),
        areas.compute_demographic_shares(inputs.population),
        threshold,
    )
    return publishing.union_published_tables(warehouse)
