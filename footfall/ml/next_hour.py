"""Forecast each area's population one hour ahead."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import to_hour_number
from footfall.mart.enrichment import add_calendar
from footfall.ml.training import (
    ModelStore,
    clamp,
    is_weekend_or_holiday,
    add_prediction,
)
from footfall.session import materialize
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse
from footfall.staging.hourly import AREA_HOUR_KEYS

# Cap on an hour's absolute deviation from its baseline, on the natural log scale. Feeds contain
# isolated spikes that do not carry over to the next hour.
_MAX_DEVIATION = 0.7


def build_lag_features(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build lag features, from past data only, for each area hour whose previous hour was observed.

    ``usual`` is the baseline: the area's mean log count at that hour on prior days of the same type.
    ``label`` is the deviation from that baseline, and ``inputs`` holds the deviations of recent hours.
    """

    def expanding_mean(*keys: str) -> Column:
        window = (
            Window.partitionBy("area_id", *keys)
            .orderBy("hour")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.avg("level").over(window)

    def lookback_window(n_hours: int):
        return Window.partitionBy("area_id").orderBy("hour").rangeBetween(-n_hours, -1)

    population = F.col("population")
    hourly_df = (
        add_calendar(series.repartition("area_id"), holidays)
        .select(
            *AREA_HOUR_KEYS,
            "population",
            to_hour_number().alias("hour"),
            is_weekend_or_holiday().alias("rest_day"),
        )
        .withColumn("level", F.when(population > 0, F.log(population)))
        .withColumn("any_day", expanding_mean("base_hour"))
        .withColumn(
            "usual", F.coalesce(expanding_mean("base_hour", "rest_day"), "any_day")
        )
        .withColumn(
            "label",
            clamp(F.col("level") - F.col("usual"), -_MAX_DEVIATION, _MAX_DEVIATION),
        )
    )
    feature_cols = [
        F.avg("label").over(lookback_window(n_hours)) for n_hours in (1, 3, 24)
    ] + [F.col("any_day") - F.col("usual")]
    return hourly_df.select(
        *AREA_HOUR_KEYS,
        population.alias("actual"),
        F.max(population).over(lookback_window(1)).alias("previous_population"),
        "usual",
        F.array(*map(F.zeroifnull, feature_cols)).alias("inputs"),
        "label",
    ).filter(F.isnotnull("previous_population"))


def forecast_next_hour(
    warehouse: Warehouse, series: DataFrame, holidays: DataFrame, cutoff: date
) -> DataFrame:
    """Train a single model on the hours before the cutoff and predict each remaining hour one step ahead.

    If an area has no history for an hour of day, the prediction falls back to the previous hour's
    population. The model and its predictions are stored in the ``ml`` layer.
    """
    features_df = materialize(
        build_lag_features(series, holidays), "next-hour-features"
    )
    is_training = F.col("base_date") < cutoff
    model_store = ModelStore(
        warehouse, "next_hour_forecast", GeneralizedLinearRegressionModel
    )
    estimator = GeneralizedLinearRegression(regParam=1e-4)
    model = model_store.train(
        estimator, features_df.filter(is_training & F.isnotnull("label"))
    )

    predicted = F.coalesce(
        F.exp(F.col("usual") + F.col("prediction")), "previous_population"
    ).alias("predicted")
    forecast = add_prediction(features_df.filter(~is_training), model)
    return warehouse.store(
        tables.NEXT_HOUR_FORECAST,
        forecast.select(*AREA_HOUR_KEYS, "actual", "previous_population", predicted),
    )
