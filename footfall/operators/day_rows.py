"""Hourly time series packed into one row per day.

Joining places to a series causes row fan-out, and keys make up most of an hourly row's size. A day
row stores the keys once and each measure as an array of 24 values, with nulls for unobserved hours.
Joins and shuffles then move 1/24 of the rows, and sums still benefit from code generation.
Jobs should pack early, operate on day rows, and explode after their last shuffle.

Array index 0 corresponds to ``first_hour``, which is 0 for all valid hours. A null or out-of-range
``base_hour`` goes into a separate day row, so packing is lossless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import date_of_hour, hour_of_day

DAY_KEYS = ("base_date", "first_hour")


def per_hour(template: str) -> Column:
    """Build a 24-element array from a SQL expression template, replacing ``{hour}`` with each index."""
    return F.expr(
        f"array({', '.join(template.format(hour=hour) for hour in range(24))})"
    )


def aggregate_to_day_rows(
    hourly_df: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Sum a measure by key, ``base_date`` and ``base_hour``, and pack the result into day rows."""
    indexed_df = hourly_df.selectExpr(
        "*",
        "base_hour - pmod(base_hour, 24) AS first_hour",
        "coalesce(pmod(base_hour, 24), 0) AS _slot",
    )
    return indexed_df.groupBy(*keys, *DAY_KEYS).agg(
        per_hour(f"sum({measure}) FILTER (WHERE _slot = {{hour}})").alias(measure)
    )


def sum_day_rows(
    days: DataFrame, keys: Sequence[str], measure: str, count_as: str | None = None
) -> DataFrame:
    """Sum day rows element-wise per key and date, optionally counting each hour's non-null values as ``count_as``."""
    agg_functions = (
        {measure: "sum", count_as: "count"} if count_as else {measure: "sum"}
    )
    hourly_aggs = [
        per_hour(f"{agg}({measure}[{{hour}}])").alias(name)
        for name, agg in agg_functions.items()
    ]
    return days.groupBy(*keys, *DAY_KEYS).agg(*hourly_aggs)


def explode_day_rows(days: DataFrame, measure: str) -> DataFrame:
    """Explode to one row per hour where ``measure`` is not null, taking that hour's element from other arrays."""
    other_dtypes = {
        name: dtype
        for name, dtype in days.dtypes
        if name not in ("first_hour", measure)
    }
    select_exprs = [
        f"get({name}, _slot) AS {name}" if dtype.startswith("array") else name
        for name, dtype in other_dtypes.items()
    ]
    return (
        days.selectExpr(
            *other_dtypes,
            "first_hour",
            f"posexplode_outer({measure}) AS (_slot, {measure})",
        )
        .filter(f"{measure} IS NOT NULL")
        .selectExpr(*select_exprs, "first_hour + _slot AS base_hour", measure)
    )


def split_spans_by_date(spans: DataFrame) -> DataFrame:
    """Split each span of hour numbers, from ``first`` to ``last`` inclusive, into one day row per date.

    In the result, ``first`` and ``last`` are hours of that day (0-23).
    """
    first = F.col("first")
    last = F.col("last")
    midnight = F.col("midnight")
    return (
        spans.withColumn(
            "midnight",
            F.explode(
                F.sequence(first - hour_of_day(first), last, F.lit(24).cast("long"))
            ),
        )
        .withColumns(
            {
                "base_date": date_of_hour(midnight),
                "first_hour": hour_of_day(midnight),
                "first": F.greatest(first - midnight, F.lit(0)),
                "last": F.least(last - midnight, F.lit(23)),
            }
        )
        .drop("midnight")
    )


def with_dictionary_encoding(
    days: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle_fn`` with string arrays dictionary-encoded to one byte per hour, then decode them."""
    string_array_cols = [
        name for name, dtype in days.dtypes if dtype == "array<string>"
    ]

    def build_column_exprs(template: str) -> dict[str, Column]:
        return {name: F.expr(template.format(name)) for name in string_array_cols}

    dictionary_cols = {
        f"_{name}": expr
        for name, expr in build_column_exprs("array_distinct({0})").items()
    }
    encoded_cols = build_column_exprs(
        "struct(_{0} AS labels, transform({0}, label -> tinyint(array_position(_{0}, label))) AS codes)"
    )
    shuffled_df = shuffle_fn(
        days.withColumns(dictionary_cols)
        .withColumns(encoded_cols)
        .drop(*dictionary_cols)
    )
    return shuffled_df.withColumns(
        build_column_exprs(
            "transform({0}.codes, code -> element_at({0}.labels, int(code)))"
        )
    )


def repartition_by_date(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort day rows for a date-partitioned table, avoiding a shuffle and sort of hourly rows.

    Range partitioning balances the write across tasks and gives each date's files disjoint key ranges.
    """
    repartitioned_df = with_dictionary_encoding(
        days, lambda encoded_df: encoded_df.repartitionByRange("base_date", *keys)
    )
    return repartitioned_df.sortWithinPartitions("base_date", *keys)
