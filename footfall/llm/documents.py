"""Helpers for keying and sampling documents and joining per-document results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import broadcast_if_small

KEY_TYPE = "struct<id:bigint,digest:bigint>"

_MAX_DOC_ID = 2**63 - 1

ColumnsBuilder = Callable[[Column], dict[str, Column]]


def document_key() -> Column:
    """Build the ``doc`` key, which identifies and orders documents even when ids are null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest")).alias("doc")


def document_id(key: str | Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(
        (F.col(key) if isinstance(key, str) else key)["id"], F.lit(_MAX_DOC_ID)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add or replace the columns that ``build_columns`` derives from one expensive expression, ``value``."""
    temp_col = get_unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_columns: ColumnsBuilder
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add or replace the columns that ``build_columns`` derives from them.

    ``results`` must have at most one row per ``doc``. ``build_columns`` receives that row as a struct,
    or null if there is no match. ``results`` is never broadcast: it grows with the corpus, and its
    arrays take far more memory than their size on disk suggests.
    """
    key_col = get_unique_column_name(docs, "key")
    result_col = get_unique_column_name(docs, "found")
    packed = results.select(
        F.col("doc").alias(key_col),
        F.struct(*results.drop("doc").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(
        packed.hint("merge"), key_col, "left"
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join ``docs`` on the ``doc`` column of a materialized table. Texts are shuffled only if that table is large."""
    key_col = get_unique_column_name(docs, "key")
    excluded_keys = broadcast_if_small(
        excluded.select(F.col("doc").alias(key_col)), max_rows=500_000
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(excluded_keys, key_col, "left_anti")
        .drop(key_col)
    )


def sample_documents(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of id and text, so the result is independent of partitioning."""
    unit_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2**53
    ).alias("draw")
    total_rows = docs.count()
    if total_rows <= max_rows:
        return docs
    oversample_fraction = 2 * max_rows / total_rows
    candidates = (
        docs.select(unit_hash)
        .filter(F.col("draw") < oversample_fraction)
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    n_candidates, max_hash = candidates.agg(F.count("*"), F.max("draw")).first()
    return docs.filter(
        unit_hash < (max_hash if n_candidates > max_rows else oversample_fraction)
    )
