"""Plans that build and enrich the crowding index."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from footfall.collection.calls import SERVICE_KEY_PATTERN
from footfall.mart import (
    adjustment,
    clean,
    enrichment,
    flow,
    nearby,
    popularity,
    refresh,
    surroundings,
)
from footfall.mart.nearby import PLACE_HOUR_KEYS, RADIUS_M
from footfall.plans.defaults import (
    SEED_LOAD_ID,
    open_inputs_and_warehouse,
    open_seeded_warehouse,
    open_warehouse,
)
from footfall.plans.views import (
    load_context_feeds,
    load_csv_lines,
    load_event_spans,
    load_index,
    load_nearby_days,
    load_enriched_scores,
)
from footfall.session import materialize, scratch_scope
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.staging.places import fill_geom
from footfall.staging.population import FeedLayout


def located_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the place and area coordinates used by the index, which also reveals location changes."""
    inputs = Inputs(spark, tables_dir)
    return nearby.valid_entity_locations(inputs.places, inputs.population)


def radius_join(
    spark: SparkSession, tables_dir: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Find the population areas within the radius of each place, with their distance."""
    inputs = Inputs(spark, tables_dir)
    return nearby.find_areas_in_range(inputs.places, inputs.population, radius_m)


def nearby_population(
    spark: SparkSession, tables_dir: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Create the analyst-facing view of the hourly population around each place."""
    inputs = Inputs(spark, tables_dir)
    return nearby.create_nearby_view(
        nearby.nearby_days(inputs.places, inputs.population, radius_m, lazy=True)
    )


def popularity_mart(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    radius_m: float = RADIUS_M,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run the main job: score each place's hourly population against its own peak and overwrite the index table."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    warehouse.table(tables.PLACES).append(
        fill_geom(inputs.table(tables.PLACES.name)), SEED_LOAD_ID
    )
    return popularity.build_mart(warehouse, radius_m, loaded_at, inputs.population)


def clean_popularity_mart(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Build the index after applying data quality rules, so duplicate places, snapshots and sources don't inflate it."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return clean.build_clean_mart(
        warehouse, inputs.places, inputs.population, inputs.areas, radius_m
    )


def mart_incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    new_from: datetime = datetime(2025, 2, 28, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the index from the earlier loads, then refresh it incrementally with new and late-arriving rows."""
    inputs = Inputs(spark, tables_dir)
    return refresh.refresh_incremental_index(
        open_warehouse(spark, output), inputs.places, inputs.population, new_from
    )


def warehouse_update(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    now: datetime | None = None,
    csv_folder: str | None = None,
    encoding: str | None = None,
    layout: FeedLayout = FeedLayout(),
    key_pattern: str = SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Run the recurring job: ingest new calls and CSV files, then rebuild the enriched index."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    open_seeded_warehouse(inputs, warehouse.folder, tables.PLACES, tables.POPULATION)
    csv_lines = load_csv_lines(inputs, csv_folder, encoding)
    context_feeds = load_context_feeds(inputs)
    now = now or datetime.now(timezone.utc)
    return flow.update(
        warehouse,
        now,
        inputs.calls,
        csv_lines,
        inputs.areas,
        context_feeds,
        layout,
        key_pattern=key_pattern,
    )


def raw_to_mart(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    key_pattern: str = SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Run the full pipeline from recorded calls through raw, staging, place master and hourly fact to the index."""
    inputs = Inputs(spark, tables_dir)
    mart = flow.run_flow(
        open_warehouse(spark, output),
        inputs.calls,
        inputs.areas,
        key_pattern=key_pattern,
    )
    measure_cols = ("population_nearby", "popularity_index", "baseline_avg")
    return mart.select(
        "place_id", "base_date", "base_hour", "place_name", *measure_cols, "day_of_week"
    )


def hourly_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each place's baseline population and observation count for each hour of day."""
    return popularity.compute_baselines(load_nearby_days(Inputs(spark, tables_dir)))


def place_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each place's peak population (index 100) and when it was last reached."""
    return popularity.compute_peaks(load_nearby_days(Inputs(spark, tables_dir)))


def baseline_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each place's nearby population against its baseline for that hour of day."""
    scored = popularity.add_baseline_index(load_index(Inputs(spark, tables_dir)))
    return scored.select(
        *PLACE_HOUR_KEYS,
        "population_nearby",
        "baseline_avg",
        "peak_population",
        "baseline_index",
    )


def nearby_poi_count(
    spark: SparkSession, tables_dir: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Count the other places around each place, in total and by type."""
    return surroundings.count_nearby_places(Inputs(spark, tables_dir).places, radius_m)


def calendar_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each index row as holiday, weekend or weekday."""
    inputs = Inputs(spark, tables_dir)
    enriched = popularity.build_index_rows(
        enrichment.add_calendar(
            popularity.score(load_nearby_days(inputs)), inputs.holidays
        )
    )
    return enriched.select(
        *PLACE_HOUR_KEYS, "popularity_index", "is_holiday", "holiday_name", "day_type"
    )


def weather_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each index row with the nearest weather zone's latest reading, unless it is stale."""
    inputs = Inputs(spark, tables_dir)
    enriched = nearby.explode_nearby_hours(
        enrichment.add_weather(load_nearby_days(inputs), inputs.places, inputs.weather)
    )
    return enriched.select(
        *PLACE_HOUR_KEYS, "zone_id", "observed_at", "weather", "temperature_c"
    )


def event_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each index row with the events running nearby in that hour."""
    inputs = Inputs(spark, tables_dir)
    enriched = nearby.explode_nearby_hours(
        enrichment.add_events(
            load_nearby_days(inputs), inputs.places, load_event_spans(inputs)
        )
    )
    return enriched.select(*PLACE_HOUR_KEYS, "n_events", "event_name")


def transit_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each index row with the subway ridership at nearby stations."""
    inputs = Inputs(spark, tables_dir)
    enriched = nearby.explode_nearby_hours(
        enrichment.add_transit(
            load_nearby_days(inputs), inputs.places, inputs.ridership
        )
    )
    return enriched.select(*PLACE_HOUR_KEYS, "riders", "n_stations")


@scratch_scope()
def enriched_mart(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the index table with its holiday, weather and event columns populated for dashboards."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return popularity.overwrite_index(
        warehouse.table(tables.POPULARITY), load_enriched_scores(inputs)
    )


@scratch_scope()
def adjustment_factors(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate index multipliers for day type, weather, events, ridership, nearby places, rating and reviews."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    factor_levels = adjustment.explode_factor_levels(_build_factor_days(inputs))
    return warehouse.store(
        tables.MULTIPLIERS, adjustment.estimate_multipliers(factor_levels)
    )


def adjusted_index(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Adjust the index for day type, weather, events, ridership, nearby places, rating and reviews."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    factor_levels = adjustment.explode_factor_levels(
        materialize(_build_factor_days(inputs), "factor-days")
    )
    multipliers = warehouse.store(
        tables.MULTIPLIERS, adjustment.estimate_multipliers(factor_levels)
    )
    adjusted = adjustment.apply_multipliers(factor_levels, multipliers)
    return adjusted.select(
        *PLACE_HOUR_KEYS, "popularity_index", "multiplier", "adjusted_index"
    )


def _build_factor_days(inputs: Inputs) -> DataFrame:
    return adjustment.select_factor_values(
        load_enriched_scores(inputs), inputs.places, inputs.ridership
    )
