"""Plans for forecasting, anomaly detection and clustering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.ml import anomalies, backtest, clusters, levels, next_hour, week_ahead
from footfall.plans.defaults import (
    FORECAST_CUTOFF,
    HISTORY_END,
    open_inputs_and_warehouse,
)
from footfall.plans.views import load_index, load_nearby_days
from footfall.session import scratch_scope
from footfall.sources.inputs import Inputs
from footfall.staging.hourly import build_area_series


@scratch_scope()
def congestion_forecast(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each place's hourly nearby population for the next week, using one global model."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return week_ahead.forecast_week(warehouse, load_nearby_days(inputs), cutoff)


@scratch_scope()
def crowd_outlook(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    start: date = HISTORY_END + timedelta(days=1),
    n_days: int = 7,
) -> DataFrame:
    """Publish each place's hourly population and crowding index forecast for the week after the history ends."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return week_ahead.outlook(warehouse, load_nearby_days(inputs), start, n_days)


@scratch_scope()
def next_hour_forecast(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Predict each area's population one hour ahead from its recent counts and seasonal pattern."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return next_hour.forecast_next_hour(
        warehouse, build_area_series(inputs.population), inputs.holidays, cutoff
    )


@scratch_scope()
def congestion_level_forecast(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Predict the feed's congestion label for each area and hour of the next week."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return levels.forecast_levels(warehouse, inputs.population, inputs.holidays, cutoff)


def seasonal_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest each area's seasonal forecast week by week, as the baseline for other forecasts."""
    return backtest.seasonal_backtest(
        build_area_series(Inputs(spark, tables_dir).population)
    )


def congestion_anomalies(
    spark: SparkSession, tables_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Flag hours in which a place's nearby population deviates strongly from its baseline for that hour of day."""
    return anomalies.flag_anomalies(
        load_nearby_days(Inputs(spark, tables_dir)), threshold
    )


def place_pattern_clusters(
    spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster places by their daily crowding profile, such as lunchtime, evening or overnight peaks."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    return clusters.cluster_places(warehouse, load_index(inputs), k)
