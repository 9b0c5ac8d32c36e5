"""Shared forecasting utilities: feature expressions and model persistence."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.folders import Folder, new_temp_name
from footfall.sources.warehouse import Warehouse


def is_weekend_or_holiday() -> Column:
    """Return whether a row's ``day_type`` is a weekend or holiday."""
    return F.col("day_type") != "weekday"


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def add_feature_vector(df: DataFrame) -> DataFrame:
    """Convert the ``inputs`` array column to the ``features`` vector that Spark ML expects."""
    return df.withColumn("features", array_to_vector(F.col("inputs")))


class ModelStore:
    """Versioned storage for one model in the ``ml`` layer."""

    def __init__(self, warehouse: Warehouse, name: str, model_class: type[Model]):
        self.folder = Folder(warehouse.spark, f"{warehouse.folder}/ml/models/{name}")
        self.model_class = model_class

    def train(self, estimator: Estimator, training_df: DataFrame) -> Model | None:
        """Fit and save a new version and return the reloaded model, or ``None`` if there is no training data."""
        if training_df.isEmpty():
            return None
        temp_name = new_temp_name()
        estimator.fit(add_feature_vector(training_df)).save(
            f"{self.folder.path}/{temp_name}"
        )
        self.folder.publish(
            temp_name, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        )
        return self.latest()

    def latest(self) -> Model | None:
        """Load the most recently saved version, or return ``None`` if there is none."""
        versions = self.folder.names()
        return (
            self.model_class.load(f"{self.folder.path}/{versions[-1]}")
            if versions
            else None
        )


def add_prediction(df: DataFrame, model: Model | None) -> DataFrame:
    """Add the model's ``prediction`` column, which is null if no model could be trained."""
    if model is None:
        return df.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(add_feature_vector(df))
