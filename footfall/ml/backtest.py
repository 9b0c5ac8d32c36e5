"""Backtest of a seasonal-mean baseline, used as the benchmark for forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_backtest(series: DataFrame) -> DataFrame:
    """Return error metrics per area and week, predicting each hour as the mean of that hour in prior weeks."""
    prior_weeks_window = (
        Window.partitionBy("area_id", F.weekday("base_date"), "base_hour")
        .orderBy("base_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        series.repartition("area_id")
        .withColumn(
            "error",
            F.abs(F.avg("population").over(prior_weeks_window) - F.col("population")),
        )
        .filter(F.isnotnull("error"))
        .groupBy("area_id", F.trunc("base_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("population").alias("actual_sum"),
            F.avg("error").alias("mean_abs_error"),
            F.try_divide(F.sum("error"), F.sum("population")).alias("relative_error"),
        )
    )
