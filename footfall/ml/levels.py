"""Forecast the feed's congestion level from a cutoff date onward."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.mart.enrichment import add_calendar
from footfall.ml.training import ModelStore, is_weekend_or_holiday, add_prediction
from footfall.operators.picking import max_row_per_key
from footfall.session import materialize
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse
from footfall.staging.hourly import AREA_HOUR_KEYS

# The feed's labels in ascending order of congestion.
CONGESTION_LEVELS = ["relaxed", "normal", "busy", "crowded"]


def get_hourly_levels(population: DataFrame) -> DataFrame:
    """Return the latest valid label per area and hour, encoded as a zero-based ``level``."""
    level = (
        F.array_position(
            F.lit(CONGESTION_LEVELS), F.lower(F.trim("congestion_level"))
        ).cast("int")
        - 1
    )
    labelled_df = (
        population.dropna(subset=list(AREA_HOUR_KEYS))
        .withColumn("level", level)
        .filter("level >= 0")
    )
    return max_row_per_key(
        labelled_df, AREA_HOUR_KEYS, ["base_time", "loaded_at", "level"]
    ).select(*AREA_HOUR_KEYS, "level")


def build_level_features(
    levels: DataFrame, holidays: DataFrame, cutoff: date
) -> DataFrame:
    """Build features from each level's relative frequency per area and hour of day before the cutoff.

    ``shares`` covers all days. ``inputs`` also includes the frequencies for the same day type
    (working day or weekend/holiday).
    """

    def level_frequencies(*keys: str) -> Column:
        indicators = [
            (F.col("label") == level).cast("int")
            for level in range(len(CONGESTION_LEVELS))
        ]
        return F.array(
            *[
                F.zeroifnull(
                    _leave_one_out_mean(indicator, ["area_id", "base_hour", *keys])
                )
                for indicator in indicators
            ]
        )

    training_label = F.when(F.col("base_date") < cutoff, F.col("level"))
    return (
        add_calendar(levels, holidays)
        .select(
            *AREA_HOUR_KEYS,
            "level",
            training_label.alias("label"),
            is_weekend_or_holiday().alias("rest_day"),
        )
        .repartition("area_id", "base_hour")
        .withColumn("same_kind", level_frequencies("rest_day"))
        .withColumn("shares", level_frequencies())
        .select(
            *AREA_HOUR_KEYS,
            "level",
            "label",
            "shares",
            F.concat("same_kind", "shares").alias("inputs"),
        )
    )


def forecast_levels(
    warehouse: Warehouse, population: DataFrame, holidays: DataFrame, cutoff: date
) -> DataFrame:
    """Train a single classifier on the hours before the cutoff and predict the label of the remaining hours.

    ``usual_level`` is the baseline: the area's most frequent level at that hour, falling back to the
    global mode. The model and its predictions are stored in the ``ml`` layer.
    """
    features_df = materialize(
        build_level_features(get_hourly_levels(population), holidays, cutoff),
        "level-features",
    )
    training_df = features_df.filter(F.col("base_date") < cutoff)

    # Many hours have identical features, so run the iterative fit on deduplicated, weighted examples.
    examples = training_df.groupBy("inputs", "label").agg(F.count("*").alias("weight"))
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, maxIter=20
    )
    model = ModelStore(warehouse, "level_forecast", LogisticRegressionModel).train(
        estimator, examples
    )

    global_mode = training_df.agg(F.mode("label", deterministic=True)).scalar()
    max_frequency = F.array_max("shares")
    baseline_level = F.when(
        max_frequency > 0, F.array_position("shares", max_frequency) - 1
    ).otherwise(global_mode)

    def decode_level(level: Column) -> Column:
        return F.get(F.lit(CONGESTION_LEVELS), level.cast("int"))

    forecast = add_prediction(
        features_df.filter(F.col("base_date") >= cutoff), model
    ).select(
        *AREA_HOUR_KEYS,
        decode_level(F.col("level")).alias("actual_level"),
        decode_level(baseline_level).alias("usual_level"),
        decode_level(F.zeroifnull("prediction")).alias("predicted_level"),
    )
    return warehouse.store(tables.LEVEL_FORECAST, forecast)


def _leave_one_out_mean(target: Column, keys: Sequence[str]) -> Column:
    """Return the mean of ``target`` over the other rows with the same key, or null if they have no values.

    ``target`` is null from the cutoff onward, so those rows get the full training mean. Training
    rows exclude their own value to prevent target leakage. The keys must include the series id,
    so that the window partition size is bounded by the date range.
    """
    window = Window.partitionBy(*keys)
    sum_of_others = F.sum(target).over(window) - F.zeroifnull(target)
    return F.try_divide(
        sum_of_others, F.count(target).over(window) - target.isNotNull().cast("int")
    )
