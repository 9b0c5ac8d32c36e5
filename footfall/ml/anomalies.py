"""Hourly population anomaly detection using the median and the median absolute deviation (MAD)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.mart.nearby import PLACE_KEYS, PLACE_HOUR_KEYS, explode_nearby_hours
from footfall.operators.day_rows import per_hour
from footfall.operators.joins import null_safe_join
from footfall.session import materialize

# Scales the median absolute deviation of normally distributed values to their standard deviation.
MAD_TO_SIGMA = 0.6745

_GROUP_KEYS = ["place_id", "first_hour"]


def flag_anomalies(days: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return hourly nearby populations with ``median_population``, ``mad``, a robust ``z_score`` and ``is_anomaly``.

    Each row is compared with all rows for the same place id and hour of day. Both medians are exact.
    The z-score is null when the MAD is zero.

    An id with a single name has one value per date, so its values can be collected and sorted. An id
    with several names, especially the null id, has no such bound and uses a histogram instead.
    """
    days = materialize(days, "nearby-days")
    shared_ids = (
        days.select(*PLACE_KEYS)
        .distinct()
        .groupBy("place_id")
        .count()
        .filter("count > 1")
    )
    unique_id_df, shared_id_df = (
        null_safe_join(days, shared_ids, ["place_id"], how)
        for how in ("left_anti", "left_semi")
    )
    stats_df = _median_mad_from_values(unique_id_df).unionByName(
        _median_mad_from_histogram(shared_id_df)
    )

    z_score = F.try_divide(
        MAD_TO_SIGMA * (F.col("population_500m") - F.col("median_population")),
        F.col("mad"),
    )
    return (
        explode_nearby_hours(null_safe_join(days, stats_df, _GROUP_KEYS))
        .select(
            *PLACE_HOUR_KEYS,
            "population_500m",
            "median_population",
            "mad",
            z_score.alias("z_score"),
        )
        .withColumn("is_anomaly", F.abs("z_score") > threshold)
    )


def _median_mad_from_values(days: DataFrame) -> DataFrame:
    def array_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
            + F.get(sorted_values, F.shiftright(size, 1)) / 2
        )

    def sorted_abs_deviations(values: Column, median: Column) -> Column:
        return F.sort_array(F.transform(values, lambda value: F.abs(value - median)))

    return (
        days.groupBy(*_GROUP_KEYS)
        .agg(F.collect_list("population_nearby").alias("days"))
        .withColumn(
            "values",
            per_hour("sort_array(array_compact(transform(days, day -> day[{hour}])))"),
        )
        .withColumn("median_population", F.transform("values", array_median))
        .withColumn(
            "mad",
            F.transform(
                F.zip_with("values", "median_population", sorted_abs_deviations),
                array_median,
            ),
        )
        .drop("days", "values")
    )


def _median_mad_from_histogram(days: DataFrame) -> DataFrame:
    """Compute the median and MAD from value counts.

    Counts are pre-aggregated before the shuffle, and the sorted windows over them can spill to disk.
    """
    hour_window = Window.partitionBy(*_GROUP_KEYS, "slot")

    def with_median(histogram: DataFrame, name: str, value: Column) -> DataFrame:
        cumulative_window = hour_window.orderBy(value).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cumulative_count = F.sum("count").over(cumulative_window)
        total_count = F.sum("count").over(hour_window)
        is_median_bin = (2 * cumulative_count >= total_count) & (
            2 * (cumulative_count - F.col("count")) <= total_count
        )
        return histogram.withColumn(name, F.when(is_median_bin, value)).withColumn(
            name, F.avg(name).over(hour_window)
        )

    values_df = days.select(
        *_GROUP_KEYS, F.posexplode("population_nearby").alias("slot", "value")
    ).dropna(subset="value")
    median_df = with_median(
        values_df.groupBy(*values_df.columns).count(),
        "median_population",
        F.col("value"),
    )
    stats_df = with_median(
        median_df, "mad", F.abs(F.col("value") - F.col("median_population"))
    )
    hourly_aggs = [
        per_hour(f"max(if(slot = {{hour}}, {name}, NULL))").alias(name)
        for name in ("median_population", "mad")
    ]
    return stats_df.groupBy(*_GROUP_KEYS).agg(*hourly_aggs)
