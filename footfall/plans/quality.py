"""Collector monitoring and data quality plans. Given a ``warehouse`` folder, monitoring plans read its call log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.defaults import (
    HISTORY_END,
    HISTORY_START,
    DEFAULT_NOW,
    SERVICE_REGION,
    open_warehouse,
)
from footfall.plans.views import load_calls
from footfall.quality import calls, places, population
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.staging.hourly import TRUSTED_SOURCES, build_area_series


def api_failure_rate(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the API failure rate per source and hour, with counts by failure type."""
    return calls.compute_failure_rates(load_calls(Inputs(spark, tables_dir), warehouse))


def collection_gaps(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find gaps in a collector's successful calls for an area that it should poll every ten minutes."""
    return calls.find_polling_gaps(load_calls(Inputs(spark, tables_dir), warehouse))


def collection_freshness(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DEFAULT_NOW,
    warehouse: str | None = None,
) -> DataFrame:
    """Report the time since the last successful call for each collector and target."""
    inputs = Inputs(spark, tables_dir)
    return calls.compute_target_freshness(
        inputs.manifests, load_calls(inputs, warehouse), now
    )


def place_call_usage(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count paid place API calls per day, and how many would have been cache hits with a one-week TTL."""
    return calls.summarize_paid_call_usage(
        load_calls(Inputs(spark, tables_dir), warehouse)
    )


def coordinate_check(
    spark: SparkSession,
    tables_dir: str,
    box: places.BoundingBox | None = SERVICE_REGION,
) -> DataFrame:
    """Validate the coordinates of all places and areas."""
    inputs = Inputs(spark, tables_dir)
    return places.check_coordinates(inputs.places, inputs.areas, box)


def place_area_name_match(
    spark: SparkSession, tables_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Match place names to the population service's area names by Jaccard similarity of their tokens."""
    inputs = Inputs(spark, tables_dir)
    return places.match_area_names(inputs.places, inputs.areas, min_score)


def duplicate_place_groups(
    spark: SparkSession, tables_dir: str, radius_m: float = 50.0
) -> DataFrame:
    """Find places stored under multiple ids in the place master, and assign each group a canonical id."""
    return places.find_duplicate_groups(Inputs(spark, tables_dir).places, radius_m)


def population_spikes(
    spark: SparkSession, tables_dir: str, ratio: int = 3
) -> DataFrame:
    """Flag implausible population counts: zeros and sudden surges or drops."""
    return population.detect_spikes(
        build_area_series(Inputs(spark, tables_dir).population), ratio
    )


def missing_hours(
    spark: SparkSession,
    tables_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """List the hours for which a registered area has no observation."""
    inputs = Inputs(spark, tables_dir)
    return population.find_missing_hours(inputs.population, inputs.areas, start, end)


def area_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily quality per area: coverage, duplicates, invalid counts, missing geometry, late loads and spikes."""
    inputs = Inputs(spark, tables_dir)
    return population.build_daily_scorecard(inputs.population, inputs.areas)


def feed_agreement(
    spark: SparkSession, tables_dir: str, yardstick: str = TRUSTED_SOURCES[0]
) -> DataFrame:
    """Compare the public and commercial feeds with the real-time feed to assess their suitability as fallbacks."""
    return population.compute_source_agreement(
        Inputs(spark, tables_dir).population, yardstick
    )


def small_cell_suppression(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    threshold: int = 10,
    columns: Sequence[str] = population.PUBLISHED_COUNTS,
) -> DataFrame:
    """Publish the population counts with small cells suppressed to avoid disclosing very small groups."""
    counts = Inputs(spark, tables_dir).population.select(
        "area_id", "source", "base_time", *population.PUBLISHED_COUNTS
    )
    published = population.suppress_small_cells(counts, columns, threshold)
    return open_warehouse(spark, output).store(tables.PUBLISHED_POPULATION, published)


def population_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each area's median and upper population percentiles, which are robust to isolated spikes."""
    return population.estimate_population_quantiles(
        Inputs(spark, tables_dir).population
    )


def feed_coverage_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many distinct areas and observations each feed delivers, per day and overall."""
    return population.estimate_feed_coverage(Inputs(spark, tables_dir).population)
