"""Forecast each place's hourly nearby population from a cutoff date onward."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import percent_of
from footfall.mart.popularity import compute_peaks
from footfall.ml.training import ModelStore, clamp, add_prediction
from footfall.operators.day_rows import DAY_KEYS, per_hour, explode_day_rows
from footfall.operators.joins import union_all
from footfall.session import materialize, estimate_task_count
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse

# Training labels are capped at this multiple of the place's mean, so outliers don't dominate the fit.
_MAX_RELATIVE_LABEL = 4.0

# Window partition keys for each seasonal group of a place's days, from finest to coarsest.
_SEASONAL_GROUP_KEYS = {
    "same_weekday": "place_id, first_hour, weekend, weekday",
    "same_kind": "place_id, first_hour, weekend",
    "any_day": "place_id, first_hour",
}
_AGG_FUNCTIONS = ("sum", "count")

# Target number of day rows aggregated per task. Their in-memory size is many times their shuffle size.
TASK_DAYS = 100_000


def weekday_totals(days: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per place and weekday with its collected ``days`` and the pre-cutoff totals.

    Each group in :data:`_SEASONAL_GROUP_KEYS` gets an hourly ``_sum`` and ``_count``, and ``any_hour`` gets
    place-level totals. The windows process seven rows per place regardless of the history length.
    """
    actuals = (
        days.filter(
            "place_id IS NOT NULL AND base_date IS NOT NULL AND first_hour IS NOT NULL"
        )
        .groupBy("place_id", *DAY_KEYS)
        .agg(per_hour("max(population_nearby[{hour}])").alias("actual"))
    )
    weekdays = (
        actuals.repartition(estimate_task_count(days, TASK_DAYS), "place_id")
        .withColumn("known", F.when(F.col("base_date") < cutoff, F.col("actual")))
        .groupBy("place_id", "first_hour", F.weekday("base_date").alias("weekday"))
        .agg(
            F.collect_list(F.struct("base_date", "actual")).alias("days"),
            per_hour("coalesce(sum(known[{hour}]), 0)").alias("sum"),
            per_hour("count(known[{hour}])").alias("count"),
        )
        .withColumn("weekend", F.col("weekday") >= 5)
    )
    hourly_totals = [
        per_hour(f"sum({agg}[{{hour}}]) OVER (PARTITION BY {keys})").alias(
            f"{group}_{agg}"
        )
        for group, keys in _SEASONAL_GROUP_KEYS.items()
        for agg in _AGG_FUNCTIONS
    ]
    place_totals = [
        F.expr(
            f"sum(aggregate({agg}, 0L, (a, b) -> a + b)) OVER (PARTITION BY place_id) AS any_hour_{agg}"
        )
        for agg in _AGG_FUNCTIONS
    ]
    return weekdays.select(
        "place_id", "first_hour", "days", *hourly_totals, *place_totals
    )


def build_seasonal_features(weekdays: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per place and hour with its ``actual`` population and features from pre-cutoff data.

    The features are the place's means for that hour on the same weekday, on the same day type and
    on all days. They are normalized by ``training_mean``, so one model serves places of all sizes.
    The means exclude a training row's own value (leave-one-out) to prevent target leakage.
    """
    training_value = F.when(F.col("base_date") < cutoff, F.col("actual"))
    training_mean = F.col("training_mean")

    def leave_one_out_mean(group: str) -> Column:
        count_of_others = F.col(f"{group}_count") - training_value.isNotNull().cast(
            "int"
        )
        return F.try_divide(
            F.col(f"{group}_sum") - F.zeroifnull(training_value), count_of_others
        )

    weekday_mean = leave_one_out_mean("same_weekday")
    all_days_mean = F.coalesce(leave_one_out_mean("any_day"), training_mean)
    day_type_mean = F.coalesce(leave_one_out_mean("same_kind"), all_days_mean)
    normalized_means = [
        mean / training_mean
        for mean in (
            F.coalesce(weekday_mean, day_type_mean),
            day_type_mean,
            all_days_mean,
        )
    ]
    days = weekdays.filter("any_hour_sum > 0").selectExpr(
        "* EXCEPT (days)",
        "any_hour_sum / any_hour_count AS training_mean",
        "inline(days)",
    )
    feature_cols = {
        "seasonal_mean": F.coalesce(weekday_mean, all_days_mean),
        "inputs": F.array(*normalized_means),
        "label": clamp(training_value / training_mean, 0.0, _MAX_RELATIVE_LABEL),
    }
    agg_cols = [
        f"{group}_{agg}"
        for group in (*_SEASONAL_GROUP_KEYS, "any_hour")
        for agg in _AGG_FUNCTIONS
    ]
    return explode_day_rows(days, "actual").withColumns(feature_cols).drop(*agg_cols)


def forecast_week(warehouse: Warehouse, days: DataFrame, cutoff: date) -> DataFrame:
    """Train a single linear model on nearby day rows before the cutoff and predict the remaining ones.

    The model and its predictions are stored in the ``ml`` layer. The predictions are returned
    with the ``seasonal_mean`` baseline.
    """
    weekdays = materialize(
        weekday_totals(materialize(days, "history"), cutoff), "weekday-totals"
    )
    return warehouse.store(
        tables.WEEK_FORECAST,
        _fit_and_predict(warehouse, "week_forecast", weekdays, cutoff),
    )


def outlook(
    warehouse: Warehouse, days: DataFrame, start: date, n_days: int = 7
) -> DataFrame:
    """Forecast every hour of the ``n_days`` from ``start``, which may be in the future, using prior history.

    ``predicted_index`` is the prediction as a percentage of the place's historical peak. A place whose
    history sums to zero gets a prediction of 0 and a null index. The model and its predictions are
    stored in the ``ml`` layer.
    """
    if n_days < 1:
        raise ValueError("An outlook covers at least one day.")
    history = materialize(days.filter(F.col("base_date") < start), "history")
    historical_peaks = compute_peaks(history).select("place_id", "peak_population")
    # Counts from the start date onward are never used, so zeros are safe placeholders for the forecast horizon.
    horizon_df = historical_peaks.select(
        "place_id",
        F.explode(
            F.sequence(F.lit(start), F.lit(start + timedelta(days=n_days - 1)))
        ).alias("base_date"),
        F.lit(0).cast("long").alias("first_hour"),
        per_hour("0L").alias("population_nearby"),
    )
    # Join the peaks before exploding the day rows, so no join has to sort hourly rows.
    weekdays = materialize(
        weekday_totals(union_all([history, horizon_df]), start), "weekday-totals"
    )
    forecast = _fit_and_predict(
        warehouse,
        "crowd_outlook",
        weekdays.join(historical_peaks, "place_id", "left"),
        start,
    )
    forecast = forecast.withColumn(
        "predicted_index", percent_of("predicted", "peak_population")
    )
    zero_population_df = explode_day_rows(
        horizon_df.join(weekdays.filter("any_hour_sum <= 0"), "place_id", "left_semi"),
        "population_nearby",
    )
    outlook_df = union_all(
        [forecast, zero_population_df.withColumn("predicted", F.lit(0.0))]
    )
    return warehouse.store(
        tables.OUTLOOK, outlook_df.select(*warehouse.table(tables.OUTLOOK).schema.names)
    )


def _fit_and_predict(
    warehouse: Warehouse, model_name: str, weekdays: DataFrame, cutoff: date
) -> DataFrame:
    features_df = build_seasonal_features(weekdays, cutoff)
    is_training = F.col("base_date") < cutoff
    model_store = ModelStore(warehouse, model_name, GeneralizedLinearRegressionModel)
    model = model_store.train(
        GeneralizedLinearRegression(regParam=1e-4), features_df.filter(is_training)
    )

    predicted = F.greatest(
        F.coalesce(F.col("prediction") * F.col("training_mean"), "seasonal_mean"),
        F.lit(0.0),
    )
    forecast = add_prediction(features_df.filter(~is_training), model).withColumn(
        "predicted", predicted
    )
    return forecast.drop("inputs", "label", "features", "prediction")
