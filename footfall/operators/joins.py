"""Union and join helpers, including null-safe joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast list of salted keys. Any key beyond the cap is joined unsalted, with the same
# result, and accounts for less than 1 / MAX_SLICED_KEYS of the rows.
MAX_SLICED_KEYS = 10_000

# Enough salt buckets per key to keep every core of a large cluster busy.
MAX_SALT_BUCKETS = 100_000

# This many narrow rows fit in a broadcast of a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class SaltingConfig:
    """Salted join settings: target ``rows`` and output ``pairs`` per salt bucket, and an optional number of ``tasks``.

    Set ``tasks`` when a small input produces a large output, as Spark would otherwise coalesce the small
    partitions. Set ``pairs`` to ``None`` when the other side has about one row per key, to skip counting it.
    """

    rows: int = 2_000
    tasks: int | None = None
    pairs: int | None = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. It should be narrow and already materialized."""
    return F.broadcast(df) if df.count() <= max_rows else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    slicing: SaltingConfig = SaltingConfig(),
) -> DataFrame:
    """Inner join two DataFrames, salting keys that have many rows in ``skewed_df`` or many output pairs.

    Adaptive query execution splits skewed partitions by input size. In a many-to-many join a small
    partition can still produce most of the output, so keys are salted using the row counts of both
    sides. A key's ``skewed_df`` rows are hashed into buckets, and its ``other_df`` rows into enough
    buckets to bound the output of each bucket pair. Each side is then replicated across the other's
    buckets. Rows with unsalted keys are not replicated. Both sides are read twice and should be
    deduplicated, as identical rows hash to the same bucket.
    """
    tagged_keys = skewed_df.select(*keys, F.lit(True).alias("_crowded"))
    n_skewed_rows = F.count_if("_crowded")
    n_right_buckets = F.lit(1)
    if slicing.pairs:
        tagged_keys = tagged_keys.union(other_df.select(*keys, F.lit(False)))
        n_right_buckets = F.ceil(
            F.least(n_skewed_rows, F.lit(slicing.rows))
            * F.count_if(~F.col("_crowded"))
            / slicing.pairs
        )
    n_left_buckets = F.ceil(n_skewed_rows / slicing.rows)
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        n_left_buckets.alias("_slices"),
        F.greatest(n_right_buckets, F.lit(1)).alias("_parts"),
    )
    skewed_keys = _broadcast_top_skewed_keys(
        bucket_counts, F.col("_slices") * F.col("_parts"), keys
    )
    left = _add_salt_columns(
        skewed_df, skewed_keys, keys, dealt="_slices", repeated="_parts"
    )
    right = _add_salt_columns(
        other_df, skewed_keys, keys, dealt="_parts", repeated="_slices"
    )
    salted_keys = [*keys, "_slices", "_parts"]
    if slicing.tasks:
        left, right = (
            side.repartition(slicing.tasks, *salted_keys) for side in (left, right)
        )
    return left.join(right, salted_keys).drop("_slices", "_parts")


def lookup_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    slice_rows: int = 250,
) -> DataFrame:
    """Inner or left join ``rows`` to their materialized ``summary``, salting skewed keys.

    The summary's ``n_rows`` column holds the row count per key, so ``rows`` is not counted again.
    """
    large_groups = summary.filter(F.col("n_rows") > slice_rows).groupBy(*keys)
    skewed_keys = _broadcast_top_skewed_keys(
        large_groups.agg(F.ceil(F.max("n_rows") / slice_rows).alias("_slices")),
        F.col("_slices"),
        keys,
    )
    left = _add_salt_columns(rows, skewed_keys, keys, dealt="_slices")
    right = _add_salt_columns(summary, skewed_keys, keys, repeated="_slices")
    return left.join(right, [*keys, "_slices"], how).drop("_slices")


def _broadcast_top_skewed_keys(
    bucket_counts: DataFrame, n_buckets: Column, keys: Sequence[str]
) -> DataFrame:
    return F.broadcast(
        bucket_counts.filter(n_buckets > 1)
        .orderBy(n_buckets.desc(), *keys)
        .limit(MAX_SLICED_KEYS)
    )


def _add_salt_columns(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    dealt: str | None = None,
    repeated: str | None = None,
) -> DataFrame:
    """Add salt columns named after the bucket count columns in ``skewed_keys``.

    The ``dealt`` salt is assigned by row hash. The ``repeated`` salt replicates the row across all buckets.
    """

    def bucket_count(count_col: str) -> Column:
        return F.expr(f"least(coalesce({count_col}, 1), {MAX_SALT_BUCKETS})")

    salts = (
        [F.pmod(F.xxhash64(*rows.columns), bucket_count(dealt)).alias(dealt)]
        if dealt
        else []
    )
    salts += (
        [
            F.explode(
                F.sequence(F.lit(0).cast("long"), bucket_count(repeated) - 1)
            ).alias(repeated)
        ]
        if repeated
        else []
    )
    return rows.join(skewed_keys, list(keys), "left").select(*rows.columns, *salts)
