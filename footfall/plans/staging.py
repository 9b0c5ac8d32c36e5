"""Plans that parse payloads and delivered files into typed rows and hourly series.

The staging tables are shared with the scheduled and streaming jobs, so these plans only append unprocessed calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import union_all
from footfall.plans.defaults import open_warehouse
from footfall.plans.views import load_csv_lines
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.staging import city, hourly, places, population, public_feed


def stg_place(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stage one typed row per place in the search and details payloads, regardless of the field set."""
    staged = places.stage_places(Inputs(spark, tables_dir).calls)
    return (
        open_warehouse(spark, output)
        .extend(tables.STAGED_PLACES, staged)
        .drop("source")
    )


def stg_population(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    layout: population.FeedLayout = population.FeedLayout(),
) -> DataFrame:
    """Stage typed, normalized and geolocated population snapshots from the raw payloads."""
    inputs = Inputs(spark, tables_dir)
    staged = population.locate(
        population.parse_snapshots(inputs.calls, layout), inputs.areas
    )
    return open_warehouse(spark, output).extend(tables.STAGED_POPULATION, staged)


def load_rejects(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine population records that fail validation for the fact table, listing the invalid columns."""
    responses = population.get_population_responses(Inputs(spark, tables_dir).calls)
    rejected = population.get_rejected_records(population.parse_records(responses))
    return (
        open_warehouse(spark, output)
        .extend(tables.REJECTED_RECORDS, rejected)
        .drop("record")
    )


def population_csv_ingest(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    encoding: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Ingest the public feed's CSV lines from the input table or a folder, and quarantine invalid lines."""
    inputs = Inputs(spark, tables_dir)
    warehouse = open_warehouse(spark, output)
    public_feed.load_csv_lines(
        warehouse, load_csv_lines(inputs, csv_folder, encoding), load_id
    )
    loaded = (
        warehouse.table(tables.PUBLIC_POPULATION)
        .read()
        .withColumn("status", F.lit("ok"))
    )
    quarantined = warehouse.table(tables.REJECTED_LINES).read()
    return union_all([loaded, quarantined]).select(
        "file_name", "status", *public_feed.CSV_FIELDS
    )


def city_context(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Split the combined city payloads into weather, event, traffic and commerce rows."""
    staged = city.stage_city_context(Inputs(spark, tables_dir).calls)
    return open_warehouse(spark, output).extend(tables.CITY_CONTEXT, staged)


def observation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate reloaded and corrected observations, keeping the latest load."""
    return hourly.deduplicate_observations(Inputs(spark, tables_dir).population)


def population_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest snapshot per area, source and hour."""
    return hourly.get_latest_per_source(Inputs(spark, tables_dir).population)


def area_hour_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select one trusted population count per area and hour across snapshots and sources."""
    return hourly.build_area_series(Inputs(spark, tables_dir).population)


def population_gap_fill(
    spark: SparkSession, tables_dir: str, max_gap_hours: int = 3
) -> DataFrame:
    """Interpolate short gaps in each area's hourly series so that outages don't distort charts and totals."""
    return hourly.interpolate_short_gaps(
        area_hour_population(spark, tables_dir), max_gap_hours
    )


def population_union(
    spark: SparkSession, tables_dir: str, priority: Sequence[str] = hourly.FEED_PRIORITY
) -> DataFrame:
    """Combine the real-time, public and commercial feeds, keeping the highest-priority source per area and hour."""
    inputs = Inputs(spark, tables_dir)
    public = public_feed.parse_csv_lines(inputs.csv_lines).filter(
        F.col("status") == "ok"
    )
    return hourly.coalesce_feeds(
        population.parse_snapshots(inputs.calls), public, inputs.population, priority
    )
