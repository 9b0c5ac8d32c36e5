"""Adjust the index for external factors, using one multiplier per factor and level."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import band
from footfall.mart.enrichment import add_transit
from footfall.mart.nearby import PLACE_KEYS
from footfall.mart.popularity import build_index_rows
from footfall.mart.surroundings import count_nearby_places
from footfall.operators.day_rows import DAY_KEYS
from footfall.operators.joins import broadcast_if_small
from footfall.staging.places import get_place_ratings

UNKNOWN = "unknown"

# Factors derived from the context columns of the index table.
CONTEXT_FACTORS = ("day_type", "weather", "event")

# Bucketed numeric factors: the source column and the lower bounds of "mid" and "high".
BUCKETED_FACTORS = {
    "transit": ("riders", (100, 500)),
    "poi": ("n_pois", (5, 20)),
    "rating": ("rating", (3.5, 4.5)),
    "reviews": ("user_rating_count", (100, 1_000)),
}

FACTORS = (*CONTEXT_FACTORS, *BUCKETED_FACTORS)


def add_context_levels(enriched_rows: DataFrame) -> DataFrame:
    """Add a level for each context factor to index rows that already have their context columns."""
    levels = {
        name: F.coalesce(name, F.lit(UNKNOWN)) for name in ("day_type", "weather")
    }
    return enriched_rows.withColumns(
        {**levels, "event": F.when(F.col("n_events") > 0, "yes").otherwise("no")}
    )


def select_factor_values(
    enriched_days: DataFrame, places: DataFrame, ridership: DataFrame
) -> DataFrame:
    """Join transit and place attributes to scored, enriched day rows, and select the index and factor inputs."""
    n_pois = count_nearby_places(places, by_type=False).drop("poi_type")
    place_attributes = get_place_ratings(places).join(n_pois, "place_id")
    factor_columns = [
        "day_type",
        "weather",
        "n_events",
        *[column for column, _ in BUCKETED_FACTORS.values()],
    ]
    days = add_transit(enriched_days, places, ridership).join(
        place_attributes, "place_id", "left"
    )
    return days.select(
        *PLACE_KEYS, *DAY_KEYS, "population_nearby", "peak_population", *factor_columns
    )


def explode_factor_levels(factor_days: DataFrame) -> DataFrame:
    """Explode the output of :func:`select_factor_values` into index rows with a level for all seven factors."""
    bucket_levels = {
        factor: F.coalesce(
            band(F.col(column), thresholds, ("low", "mid", "high")), F.lit(UNKNOWN)
        )
        for factor, (column, thresholds) in BUCKETED_FACTORS.items()
    }
    return add_context_levels(build_index_rows(factor_days)).withColumns(bucket_levels)


def estimate_multipliers(
    factor_rows: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the mean index per factor and level, and its ratio to the overall mean as ``multiplier``.

    Rows are pre-aggregated per combination of levels (a few thousand in total), so only those
    aggregates are unpivoted by factor. The multiplier is 1 unless both means are positive.
    """
    combinations = (
        factor_rows.filter(_is_adjustable())
        .groupBy(*factors)
        .agg(F.count("*").alias("n_rows"), F.sum("popularity_index").alias("total"))
    )
    level_totals = (
        combinations.unpivot(["n_rows", "total"], list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
    )
    factor_window = Window.partitionBy("factor")
    mean = F.col("total") / F.col("n_rows")
    overall_mean = F.sum("total").over(factor_window) / F.sum("n_rows").over(
        factor_window
    )
    multiplier = F.when((mean > 0) & (overall_mean > 0), mean / overall_mean).otherwise(
        1.0
    )
    return level_totals.select(
        "factor",
        "level",
        "n_rows",
        mean.alias("mean_index"),
        multiplier.alias("multiplier"),
    )


def apply_multipliers(
    factor_rows: DataFrame, multipliers: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Add the product of each row's multipliers, and the index divided by that product and clamped to [0, 100]."""
    rows = factor_rows
    multipliers = broadcast_if_small(multipliers)
    for factor in factors:
        factor_multipliers = multipliers.filter(F.col("factor") == factor).select(
            "level", "multiplier"
        )
        rows = rows.join(
            factor_multipliers.toDF(factor, f"{factor}_multiplier"), factor, "left"
        )
    multiplier = F.when(
        _is_adjustable(),
        reduce(mul, [F.col(f"{factor}_multiplier") for factor in factors]),
    )
    adjusted = F.try_divide("popularity_index", "multiplier")
    clamped = F.when(adjusted < 0, 0.0).when(adjusted > 100, 100.0).otherwise(adjusted)
    return rows.select(*factor_rows.columns, multiplier.alias("multiplier")).withColumn(
        "adjusted_index", clamped
    )


def _is_adjustable() -> Column:
    return F.isnotnull("place_id") & F.isnotnull("popularity_index")
