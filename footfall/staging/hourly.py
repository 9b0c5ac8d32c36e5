"""Reduce multiple snapshots, loads and feeds to one population count per area and hour.

A population count is a point-in-time measure, so every reduction here selects a row and never sums rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import split_hour_number, to_hour_number
from footfall.functions.measures import population_count
from footfall.operators.day_rows import aggregate_to_day_rows
from footfall.operators.joins import union_all
from footfall.operators.picking import max_row_per_key
from footfall.staging.population import FACT_KEY, LOAD_ORDER

AREA_HOUR_KEYS = ("area_id", "base_date", "base_hour")

# Sources from most to least trusted. Unlisted sources share one tier below these.
TRUSTED_SOURCES = ("seoul_citydata_ppltn", "living_population")
COMMERCIAL_SOURCES = ("telecom", "wifi_sensor")
FEED_PRIORITY = ("realtime", "public", "commercial")


def deduplicate_observations(population: DataFrame) -> DataFrame:
    """Return the last loaded row per area, source and time, with the original row count as ``n_rows``."""
    observations = population.dropna(subset=["area_id", "base_time"])
    return max_row_per_key(
        observations,
        ["area_id", "source", "base_time"],
        LOAD_ORDER[1:],
        F.count("*").alias("n_rows"),
    )


def get_latest_per_source(population: DataFrame) -> DataFrame:
    """Return the latest snapshot per area, source and hour, with the distinct count as ``n_snapshots``."""
    valid_rows = population.dropna(subset=list(AREA_HOUR_KEYS))
    distinct_snapshots = max_row_per_key(
        valid_rows, [*FACT_KEY, "base_time"], LOAD_ORDER[1:]
    )
    return max_row_per_key(
        distinct_snapshots,
        FACT_KEY,
        LOAD_ORDER,
        F.count("base_time").alias("n_snapshots"),
    )


def build_area_series(population: DataFrame) -> DataFrame:
    """Return the latest valid count from the most trusted source for each area and hour.

    This is the base series for area analyses, with the ``population`` and its source's ``tier``. Each area
    has at most one row per hour regardless of input size, so windows partitioned by area are safe from skew.
    """
    source_rank = F.array_position(F.lit(list(TRUSTED_SOURCES)), F.col("source")).cast(
        "int"
    )
    tier = F.when(source_rank > 0, source_rank).otherwise(len(TRUSTED_SOURCES) + 1)
    candidates = _filter_valid_counts(population, population_count()).withColumn(
        "trust", -tier
    )
    selected = max_row_per_key(
        candidates, AREA_HOUR_KEYS, ["trust", "base_time", "loaded_at", "population"]
    )
    return selected.selectExpr(*AREA_HOUR_KEYS, "population", "-trust AS tier")


def interpolate_short_gaps(series: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Linearly interpolate short gaps in a :func:`build_area_series` result, flagging new rows as ``filled``.

    Interpolated counts are rounded down. Gaps longer than ``max_gap_hours`` are left missing, because
    linear interpolation is unreliable over a span such as a whole night.
    """
    window = Window.partitionBy("area_id").orderBy("hour")
    hours_to_next = F.lead("hour").over(window) - F.col("hour")
    steps = F.when(
        hours_to_next.between(1, max_gap_hours + 1), hours_to_next
    ).otherwise(1)
    interpolation_expr = (
        "(population * (steps - step) + coalesce(following, 0) * step) div steps"
    )
    return (
        series.select("area_id", to_hour_number().alias("hour"), "population")
        .withColumns({"steps": steps, "following": F.lead("population").over(window)})
        .withColumn("step", F.expr("explode(sequence(0L, steps - 1))"))
        .withColumns(split_hour_number(F.col("hour") + F.col("step")))
        .selectExpr(
            *AREA_HOUR_KEYS, f"{interpolation_expr} AS population", "step > 0 AS filled"
        )
    )


def build_source_series(population: DataFrame) -> DataFrame:
    """Return the latest valid count per area, source and hour, as ``population``."""
    candidates = _filter_valid_counts(population, population_count())
    return max_row_per_key(
        candidates, FACT_KEY, ["base_time", "loaded_at", "population"]
    ).select(*FACT_KEY, "population")


def build_area_days(series: DataFrame) -> DataFrame:
    """Aggregate a :func:`build_area_series` result into day rows of ``population``, for joins that fan out.

    Repartitioning first colocates a day's hours; otherwise every task would emit a mostly empty row per day.
    """
    return aggregate_to_day_rows(
        series.repartition("area_id"), ["area_id"], "population"
    )


def coalesce_feeds(
    realtime: DataFrame,
    public: DataFrame,
    population: DataFrame,
    priority: Sequence[str] = FEED_PRIORITY,
) -> DataFrame:
    """Return the count from the first feed in ``priority`` that has one for each area and hour, plus ``n_feeds``.

    ``realtime`` holds staged snapshots and ``public`` the valid CSV rows, where a corrected file's name
    sorts after the one it replaces. The commercial feed comes from the ``population`` fact rows. Feeds
    not listed in ``priority`` are not read.
    """
    commercial = population.filter(F.col("source").isin(*COMMERCIAL_SOURCES))
    feeds = {
        "realtime": (realtime, population_count(), ["base_time", "collected_at"]),
        "public": (public, F.col("population_total"), ["file_name"]),
        "commercial": (commercial, population_count(), ["base_time", "loaded_at"]),
    }
    if (
        not priority
        or len(set(priority)) != len(priority)
        or not set(priority) <= set(feeds)
    ):
        raise ValueError(f"priority must list some of {sorted(feeds)}, each once.")

    def get_latest_counts(rank: int, feed: str) -> DataFrame:
        df, count_col, order_cols = feeds[feed]
        latest = max_row_per_key(
            _filter_valid_counts(df, count_col),
            AREA_HOUR_KEYS,
            [*order_cols, "population"],
        )
        return latest.select(
            *AREA_HOUR_KEYS,
            F.lit(-rank).alias("trust"),
            F.lit(feed).alias("feed"),
            "population",
        )

    candidates = union_all(
        get_latest_counts(rank, feed) for rank, feed in enumerate(priority)
    )
    n_feeds = F.count("*").cast("int").alias("n_feeds")
    return max_row_per_key(
        candidates, AREA_HOUR_KEYS, ["trust", "feed", "population"], n_feeds
    ).drop("trust")


def _filter_valid_counts(df: DataFrame, count_col: Column) -> DataFrame:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in AREA_HOUR_KEYS)
    return df.withColumn("population", count_col).filter(
        f"{keys_not_null} AND population >= 0"
    )
