"""Plans that create the warehouse and upsert into its dimension and fact tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import timestamp_literal
from footfall.plans.defaults import DEFAULT_NOW, open_seeded_warehouse, open_warehouse
from footfall.plans.views import load_csv_lines
from footfall.quality.warehouse import compute_daily_volumes, build_table_inventory
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.staging import events, places, population, public_feed


def warehouse_setup(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Create the layers and core tables, seed the places and population, and return the table inventory."""
    warehouse = open_warehouse(spark, output)
    warehouse.create()
    open_seeded_warehouse(
        Inputs(spark, tables_dir), warehouse.folder, tables.PLACES, tables.POPULATION
    )
    warehouse.create()
    return build_table_inventory(warehouse)


def clustered_write_scan(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    start: date = date(2025, 2, 10),
    end: date = date(2025, 2, 16),
) -> DataFrame:
    """Write the population fact table partitioned and clustered, then read it by name and summarize a date range."""
    warehouse = open_seeded_warehouse(
        Inputs(spark, tables_dir), output, tables.POPULATION
    )
    return compute_daily_volumes(warehouse.read(tables.POPULATION.name, start, end))


def geom_backfill(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill ``geom`` in the place master for places that have coordinates but no geometry."""
    updated = places.backfill_geom(
        open_seeded_warehouse(Inputs(spark, tables_dir), output, tables.PLACES)
    )
    return updated.selectExpr(
        "place_id",
        "lat",
        "lng",
        "geom.lng AS geom_lng",
        "geom.lat AS geom_lat",
        "filled",
    )


def dim_place_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the collected search and details payloads into the place master, one row per place."""
    inputs = Inputs(spark, tables_dir)
    warehouse = open_seeded_warehouse(inputs, output, tables.PLACES)
    staged = warehouse.extend(tables.STAGED_PLACES, places.stage_places(inputs.calls))
    place_master = places.upsert_places(warehouse, staged)
    return place_master.drop(
        "place_resource_name", "geom", "regular_opening_hours", "source"
    )


def population_fact_merge(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Convert unprocessed population payloads to hourly rows and upsert them into the fact table."""
    inputs = Inputs(spark, tables_dir)
    warehouse = open_seeded_warehouse(inputs, output, tables.POPULATION)
    population.merge_new_calls(warehouse, inputs.calls, inputs.areas)
    return (
        warehouse.table(tables.POPULATION)
        .read()
        .select(*population.FACT_KEY, *population.LOAD_ORDER)
    )


def public_feed_merge(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    encoding: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Upsert public feed CSV lines from the input table or a folder into the fact table; corrections take priority."""
    inputs = Inputs(spark, tables_dir)
    warehouse = open_seeded_warehouse(inputs, output, tables.POPULATION)
    public_feed.merge_csv_lines(
        warehouse, load_csv_lines(inputs, csv_folder, encoding), inputs.areas, now
    )
    output_columns = (
        "area_name",
        *population.LOAD_ORDER,
        "male_count",
        "female_count",
        "geom.lng",
        "geom.lat",
    )
    return (
        warehouse.table(tables.POPULATION)
        .read()
        .select(*population.FACT_KEY, *output_columns)
    )


def dim_event_upsert(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    backfill_before: datetime = datetime(2025, 2, 17, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the event dimension from the recent listings, then backfill the older ones."""
    warehouse = open_warehouse(spark, output)
    is_backfill = F.col("listed_at") < timestamp_literal(backfill_before)
    for batch_filter in (~is_backfill, is_backfill):
        events.upsert_events(
            warehouse, Inputs(spark, tables_dir).listings.filter(batch_filter)
        )
    return warehouse.table(tables.EVENTS).read()
