"""Data quality checks and small-cell suppression for the population feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.functions.clock import split_hour_number, to_hour_number, seconds_between
from footfall.functions.measures import safe_corr, population_count
from footfall.session import materialize
from footfall.sources.schemas import AGE_COUNTS, SEX_COUNTS
from footfall.staging.hourly import (
    AREA_HOUR_KEYS,
    TRUSTED_SOURCES,
    build_area_series,
    build_source_series,
)

PUBLISHED_COUNTS = ("population_total", *SEX_COUNTS, *AGE_COUNTS)


def detect_spikes(series: DataFrame, ratio: int = 3) -> DataFrame:
    """Return the hours of an area series flagged as ``zero``, or as a ``surge`` or ``drop`` by at least ``ratio`` times.

    Each hour is compared with the area's previous observation, regardless of the gap between them.
    """
    area_window = Window.partitionBy("area_id").orderBy("base_date", "base_hour")
    current = F.col("population")
    previous = F.col("previous_population")
    flag = (
        F.when(current == 0, "zero")
        .when(
            (previous > 0) & (current >= F.try_multiply(previous, F.lit(ratio))),
            "surge",
        )
        .when(F.try_multiply(current, F.lit(ratio)) <= previous, "drop")
    )
    return (
        series.select(
            *AREA_HOUR_KEYS,
            "population",
            F.lag("population").over(area_window).alias("previous_population"),
        )
        .withColumn("flag", flag)
        .filter(F.col("flag").isNotNull())
    )


def find_missing_hours(
    population: DataFrame, areas: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the local hours from ``start`` to ``end`` (inclusive) that have no rows, per registered area.

    ``gap_hours`` is the length of the contiguous gap containing the hour. Only the gaps between
    observed hours are exploded, which avoids building the full area-by-hour grid for a complete feed.
    """
    start_hour, stop_hour = (
        F.unix_date(F.lit(day)).cast("long") * 24
        for day in (start, end + timedelta(days=1))
    )
    observed = (
        population.filter(
            F.col("base_date").between(start, end) & F.col("base_hour").between(0, 23)
        )
        .select("area_id", to_hour_number().alias("hour"))
        .distinct()
        .join(areas, "area_id", "left_semi")
    )
    # A sentinel row just past the range closes each area's trailing gap, even if the area has no observations.
    with_sentinels = observed.unionByName(
        areas.select("area_id", stop_hour.alias("hour"))
    )
    gap_start = F.coalesce(
        F.lag("hour").over(Window.partitionBy("area_id").orderBy("hour")) + 1,
        start_hour,
    )
    return (
        with_sentinels.withColumn("gap_hours", F.col("hour") - gap_start)
        .filter(F.col("gap_hours") > 0)
        .withColumn(
            "missing",
            F.explode(
                F.sequence(F.col("hour") - F.col("gap_hours"), F.col("hour") - 1)
            ),
        )
        .withColumns(split_hour_number(F.col("missing")))
        .select(*AREA_HOUR_KEYS, "gap_hours")
    )


def build_daily_scorecard(
    population: DataFrame, areas: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count rows, missing hours, duplicates, invalid counts, missing geometry, late loads and spikes per area and date."""
    day_keys = ["area_id", "base_date"]
    is_late = (
        seconds_between(F.col("base_time"), F.col("loaded_at"))
        > late_after.total_seconds()
    )
    hour_bit = F.expr(
        "CASE WHEN base_hour BETWEEN 0 AND 23 THEN shiftleft(1, int(base_hour)) ELSE 0 END"
    )
    observations = (
        population.filter("area_id IS NOT NULL AND base_date IS NOT NULL")
        .groupBy(*day_keys, "source", "base_time")
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(hour_bit).alias("hours"),
            F.count_if(population_count() >= 0).alias("counted"),
            F.count_if(geo.is_valid_coordinate("geom.lng", "geom.lat")).alias(
                "located"
            ),
            F.count_if(is_late).alias("late"),
        )
    )
    daily_metrics = observations.groupBy(*day_keys).agg(
        F.sum("rows").alias("n_rows"),
        (24 - F.bit_count(F.bit_or("hours"))).cast("long").alias("n_missing_hours"),
        F.sum(F.when(F.isnotnull("base_time"), F.col("rows") - 1).otherwise(0)).alias(
            "n_duplicates"
        ),
        (F.sum("rows") - F.sum("counted")).alias("n_bad_counts"),
        (F.sum("rows") - F.sum("located")).alias("n_unlocated"),
        F.sum("late").alias("n_late"),
    )
    spike_counts = (
        detect_spikes(build_area_series(population))
        .groupBy(*day_keys)
        .agg(F.count("*").alias("n_spikes"))
    )
    return (
        daily_metrics.join(spike_counts, day_keys, "left")
        .join(
            areas.select("area_id", F.lit(True).alias("registered")), "area_id", "left"
        )
        .fillna({"n_spikes": 0, "registered": False})
        .select(
            *day_keys, "registered", *daily_metrics.columns[len(day_keys) :], "n_spikes"
        )
    )


def compute_source_agreement(
    population: DataFrame, reference_source: str = TRUSTED_SOURCES[0]
) -> DataFrame:
    """Compare every other source's counts with ``reference_source`` over their overlapping hours, per area.

    A ``level_ratio`` far from one with a high ``correlation`` means that a source only needs rescaling
    to serve as a fallback for the reference source.
    """
    series = materialize(build_source_series(population), "source-series")
    is_reference = F.col("source").eqNullSafe(reference_source)
    reference_series = series.filter(is_reference).select(
        *AREA_HOUR_KEYS, F.col("population").alias("trusted")
    )
    return (
        series.filter(~is_reference)
        .join(reference_series, list(AREA_HOUR_KEYS))
        .groupBy("area_id", "source")
        .agg(
            F.count("*").alias("n_hours"),
            F.try_divide(F.sum("population"), F.sum("trusted")).alias("level_ratio"),
            F.avg(F.abs(F.col("population") - F.col("trusted"))).alias(
                "mean_abs_difference"
            ),
            safe_corr("population", "trusted").alias("correlation"),
        )
    )


def suppress_small_cells(
    df: DataFrame, columns: Sequence[str] = PUBLISHED_COUNTS, threshold: int = 10
) -> DataFrame:
    """Null out counts from 1 to ``threshold - 1``, as they could identify individuals.

    Adds ``n_suppressed``, the number of suppressed cells in the row, and a ``suppressed`` flag.
    """
    is_small = {name: F.col(name).between(1, threshold - 1) for name in columns}
    masked_columns = {
        name: F.when(~condition, F.col(name)) for name, condition in is_small.items()
    }
    n_suppressed = sum(
        (F.when(condition, 1).otherwise(0) for condition in is_small.values()), F.lit(0)
    )
    masked_df = df.withColumns({**masked_columns, "n_suppressed": n_suppressed})
    return masked_df.withColumn("suppressed", F.col("n_suppressed") > 0)


def estimate_population_quantiles(
    population: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact peak and the approximate median, 90th and 99th percentiles per area and source.

    The quantile sketches have a bounded size and are built map-side, before the shuffle.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stats = (
        population.filter(F.col("area_id").isNotNull() & (population_count() >= 0))
        .groupBy("area_id", "source")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(population_count()).alias("peak_population"),
            F.percentile_approx(
                population_count(), list(quantiles.values()), round(1 / rank_error)
            ).alias("levels"),
        )
    )
    return stats.withColumns(
        {name: F.col("levels")[i] for i, name in enumerate(quantiles)}
    ).drop("levels")


def estimate_feed_coverage(population: DataFrame, precision: int = 14) -> DataFrame:
    """Compute row counts and approximate distinct counts of areas and observations per source and date.

    A row with a null date is the source's rollup over all dates. It merges the daily HyperLogLog
    sketches, so the table is scanned only once. The default precision has a standard error below 1%.
    """
    daily_sketches = (
        population.dropna(subset=["source", "area_id", "base_date", "base_time"])
        .groupBy("source", "base_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("area_id"), precision).alias("areas"),
            F.hll_sketch_agg(F.xxhash64("area_id", "base_time"), precision).alias(
                "observations"
            ),
        )
    )
    return daily_sketches.groupingSets(
        [["source", "base_date"], ["source"]], "source", "base_date"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("approx_areas"),
        F.hll_sketch_estimate(F.hll_union_agg("observations")).alias(
            "approx_observations"
        ),
    )
