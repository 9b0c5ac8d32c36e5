"""Incrementally refresh a stored index from new loads, without reprocessing old facts."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import timestamp_literal
from footfall.mart.nearby import PLACE_KEYS, RADIUS_M, nearby_days
from footfall.mart.popularity import build_index_rows, score
from footfall.operators.day_rows import (
    DAY_KEYS,
    repartition_by_date,
    aggregate_to_day_rows,
    per_hour,
)
from footfall.operators.joins import union_all
from footfall.session import scratch_scope
from footfall.sources import tables
from footfall.sources.warehouse import Table, Warehouse

_EARLIER_VERSION_LABEL = "earlier version"


class _RefreshState(NamedTuple):
    """The index's load-time watermark, its number of ingested fact rows, and the refresh that wrote it."""

    until_micros: int = -(2**62)
    n_rows: int = -1
    refresh: str = ""


def rescore(*dfs: DataFrame) -> DataFrame:
    """Sum day rows of ``population_nearby`` and ``population_before``, and score them for a date-partitioned write.

    Nearby population is additive, so the stored value is the only state needed. ``change`` is
    ``inserted`` for a new row, ``recounted`` if its population changed, ``rescaled`` if only its place's
    peak changed, and ``same`` otherwise.
    """
    days = (
        union_all(dfs)
        .groupBy(*PLACE_KEYS, *DAY_KEYS)
        .agg(
            *[
                per_hour(f"sum({name}[{{hour}}])").alias(name)
                for name in ("population_nearby", "population_before")
            ]
        )
    )
    change = (
        F.when(F.isnull("population_before"), "inserted")
        .when(F.col("population_before") != F.col("population_nearby"), "recounted")
        .when(F.col("peak_before") != F.col("peak_population"), "rescaled")
        .otherwise("same")
    )
    scored = score(days, peak_before="population_before")
    return build_index_rows(repartition_by_date(scored, PLACE_KEYS)).withColumn(
        "change", change
    )


@scratch_scope()
def refresh_mart(
    warehouse: Warehouse,
    places: DataFrame,
    new_rows: DataFrame,
    load_id: str,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Merge a load of population rows, for any dates, into the incremental index and return the index.

    The merge is idempotent per ``load_id``. The previous table stays readable until the new one is
    complete. ``places`` must be the same for all loads; rebuild after the master changes.
    """
    mart = warehouse.table(tables.INCREMENTAL_POPULARITY)
    rows = rescore(_read_stored_days(mart), nearby_days(places, new_rows, radius_m))
    mart.replace_in_order(rows.select(*mart.schema.names), load_id)
    return mart.read()


def refresh_incremental_index(
    warehouse: Warehouse,
    places: DataFrame,
    facts: DataFrame,
    new_from: datetime,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Bring the incremental index up to date with a growing fact table, and return it.

    Rows loaded before ``new_from`` form the earlier version that ``change`` is computed against, and the
    remaining rows are then merged in. The table stores a ``loaded_at`` watermark, so no row is added
    twice, regardless of ``new_from``. If the watermark is already past a new ``new_from``, the table's
    current contents are used as the earlier version.
    """
    mart = warehouse.table(tables.INCREMENTAL_POPULARITY)
    if _RefreshState(**mart.note()).until_micros < round(new_from.timestamp() * 1e6):
        is_earlier = F.isnull("loaded_at") | (
            F.col("loaded_at") < timestamp_literal(new_from)
        )
        _take_new_rows(
            mart, places, facts.filter(is_earlier), _EARLIER_VERSION_LABEL, radius_m
        )
    _take_new_rows(
        mart, places, facts, new_from.astimezone(timezone.utc).isoformat(), radius_m
    )
    return mart.read()


@scratch_scope()
def _take_new_rows(
    mart: Table, places: DataFrame, facts: DataFrame, refresh: str, radius_m: float
) -> None:
    """Merge facts past the watermark, reading only ``loaded_at`` from older ones. Late rows force a full recompute."""
    state = _RefreshState(**mart.note())
    is_new = F.col("loaded_at") > F.timestamp_micros(F.lit(state.until_micros))
    latest_micros = F.greatest(
        F.unix_micros(F.max("loaded_at")), F.lit(state.until_micros)
    )
    n_rows, n_new, watermark = facts.agg(
        F.count("*"), F.count_if(is_new), latest_micros
    ).first()
    needs_recompute = n_rows - n_new > state.n_rows
    if not (n_new or needs_recompute or state.refresh == _EARLIER_VERSION_LABEL):
        return

    stored = _read_stored_days(mart, keep_before=state.refresh == refresh)
    if needs_recompute:
        rows = rescore(
            stored.drop("population_nearby"), nearby_days(places, facts, radius_m)
        )
    else:
        rows = rescore(stored, nearby_days(places, facts.filter(is_new), radius_m))
    new_state = _RefreshState(
        watermark, n_rows if needs_recompute else state.n_rows + n_new, refresh
    )._asdict()
    mart.replace_in_order(
        rows.select(*mart.schema.names, "population_before"), note=new_state
    )


def _read_stored_days(mart: Table, keep_before: bool = False) -> DataFrame:
    """Read the index as day rows, resetting ``population_before`` to the current population unless ``keep_before``."""
    rows = mart.read_with_bookkeeping()
    current_days = aggregate_to_day_rows(rows, PLACE_KEYS, "population_nearby")
    if keep_before:
        return union_all(
            [current_days, aggregate_to_day_rows(rows, PLACE_KEYS, "population_before")]
        )
    return current_days.withColumn("population_before", F.col("population_nearby"))
