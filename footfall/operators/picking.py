"""Skew-resistant selection of the top rows per key, without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's maximum row, with nulls sorting lowest in every column.

    This uses an aggregate rather than a ranking window, so partial aggregation reduces each key to
    one row per task before the shuffle, however many rows the key has. Any extra ``aggregates``
    are computed over the key's rows in the same pass.
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_chosen"), *aggregates
    )
    return aggregated_df.select(
        *keys, "_chosen.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in the column named by ``rank``.

    Spark applies the limit within each task first, so at most ``k`` rows per key and task are shuffled.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank) <= k)
