"""Expressions for population counts, ratios and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def population_count() -> Column:
    """Return the population total, falling back to the estimate's upper bound. Zero is not treated as missing."""
    return F.coalesce("population_total", "max_population")


def percent_of(value: Column | str, total: Column | str) -> Column:
    """Return ``value`` as a percentage of ``total``, unrounded and unclamped; null if ``total`` is zero."""
    return F.try_divide(value, total) * 100


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``; null unless ``denominator`` is positive."""
    return F.when(denominator > 0, numerator / denominator)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as the largest number."""
    return F.when(~F.isnan(column), F.col(column))


def band(value: Column, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin a value into a labelled band. Each threshold is an inclusive lower bound; null stays null."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError("There must be one more label than cuts.")
    case_expr = F.when(value.isNull(), None)
    for threshold, label in zip(thresholds, labels):
        case_expr = case_expr.when(value < threshold, label)
    return case_expr.otherwise(labels[-1])


def safe_corr(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation aggregate of two non-null columns; null if either is constant."""
    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return F.when(
        has_variance,
        F.try_divide(
            F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
        ),
    )
