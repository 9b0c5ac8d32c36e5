"""Load the raw layer from API calls, and rebuild or backfill it from the archive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.collection.calls import (
    AREA_POPULATION,
    FEED_LABELS,
    PLACE_SEARCH,
    build_dead_letters,
)
from footfall.functions.clock import utc_date
from footfall.functions.payload import first_place_id
from footfall.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, union_all
from footfall.session import materialize, scratch_scope, run_concurrently
from footfall.sources import tables
from footfall.sources.archive import Archive
from footfall.sources.warehouse import LoadId, Table, Warehouse

RAW_TABLES = {PLACE_SEARCH: tables.PLACES_RAW, AREA_POPULATION: tables.POPULATION_RAW}

# The column that holds the call's target name in each raw table.
_TARGET_COLUMNS = {PLACE_SEARCH: "query", AREA_POPULATION: "area_name"}


def to_raw_rows(payloads: DataFrame, source: str) -> DataFrame:
    """Convert one source's successful calls to raw table rows, keeping ``response_id`` and the unmodified body."""
    place_id_columns = (
        [first_place_id(F.col("body")).alias("place_id")]
        if source == PLACE_SEARCH
        else []
    )
    return payloads.filter(F.col("source") == source).select(
        "collected_at",
        F.col("name").alias(_TARGET_COLUMNS[source]),
        *place_id_columns,
        F.col("body").alias("raw_json"),
        F.lit(FEED_LABELS[source]).alias("source"),
        "response_id",
    )


def append_raw(
    warehouse: Warehouse,
    payloads: DataFrame,
    source: str,
    load_id: LoadId | None = None,
    in_time_order: bool = False,
) -> None:
    """Append one source's successful calls to its raw table, one row per call.

    Set ``in_time_order`` if the input is roughly sorted by time, to write the date partitions without a shuffle.
    """
    warehouse.table(RAW_TABLES[source]).append(
        to_raw_rows(payloads, source), load_id, balanced=in_time_order
    )


def store_calls(
    warehouse: Warehouse,
    classified_calls: DataFrame,
    sources: Sequence[str] = tuple(RAW_TABLES),
    in_time_order: bool = False,
) -> None:
    """Append successful calls from ``sources`` to the raw tables and failed calls to the dead-letter table.

    The calls must be distinct and have an ``outcome``. Those already in a table are skipped, so loads
    are idempotent. See :func:`append_raw` for ``in_time_order``.
    """
    ok_calls = classified_calls.filter(F.col("outcome") == "ok")
    rows_by_table = {
        RAW_TABLES[source]: to_raw_rows(ok_calls, source) for source in sources
    }
    rows_by_table[tables.FAILED_CALLS] = build_dead_letters(classified_calls)
    appends = [
        partial(warehouse.table(spec).append_unseen, rows, in_time_order)
        for spec, rows in rows_by_table.items()
    ]
    run_concurrently(warehouse.spark, *appends)


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Drop duplicate calls. If the duplicated ids are few enough to broadcast, only their bodies are shuffled."""
    call_id = F.zeroifnull("response_id")
    counts = calls.groupBy(call_id.alias("repeated_id")).count()
    duplicate_ids = materialize(
        counts.filter("count > 1").drop("count"), "repeated-calls"
    )
    if duplicate_ids.count() > MAX_BROADCAST_ROWS:
        return calls.distinct()
    join_duplicate_ids = partial(
        calls.join, F.broadcast(duplicate_ids), call_id == F.col("repeated_id")
    )
    return join_duplicate_ids("left_anti").union(
        join_duplicate_ids("left_semi").distinct()
    )


@contextmanager
def new_calls(calls: DataFrame, ledger: Table) -> Iterator[DataFrame]:
    """Yield the distinct calls not yet in a job's ``ledger``, materialized for the duration of the block.

    Calls are committed to the ledger only after the block completes, so they are reprocessed after a
    failure. Unlike a watermark, this never misses late-arriving calls, and unlike streaming state it
    uses no memory. Only ids are compared, so resubmitting a long history shuffles none of its bodies
    as long as there are few new calls.
    """
    with scratch_scope():
        if ledger.is_loaded():
            new_ids = materialize(
                ledger.unseen(calls.select("response_id", "collected_at")), "new-calls"
            )
            calls = calls.join(
                broadcast_if_small(new_ids.select("response_id")),
                "response_id",
                "left_semi",
            )
        unprocessed = materialize(deduplicate_calls(calls), "calls", compact=True)
        yield unprocessed
        ledger.append(unprocessed.select("response_id", "collected_at"))


def replay_archive(
    archive: Archive,
    sources: Sequence[str] = tuple(RAW_TABLES),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rebuild the raw rows for a UTC date range from archived files in either layout."""
    place_id = F.when(F.col("source") == PLACE_SEARCH, first_place_id(F.col("body")))
    return (
        archive.read_any_layout(sources, start, end)
        .select(
            "collected_at",
            "source",
            "name",
            place_id.alias("place_id"),
            F.col("body").alias("raw_json"),
        )
        .replace(FEED_LABELS, subset="source")
    )


def recover(
    warehouse: Warehouse,
    archive: Archive,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Backfill archived calls that are missing from the raw tables, and report counts per source and date.

    Raw rows may have no call id, so the two sides are compared as multisets: given three archived calls
    with identical content and one stored row, two are appended. Rows are compared by SHA-256 digest,
    so only the bodies of missing rows are shuffled. Recovery is idempotent.
    """

    def backfill_source(source: str) -> DataFrame:
        table = warehouse.table(RAW_TABLES[source])
        digest = _call_digest(source)
        archived = to_raw_rows(archive.read([source], start, end), source).withColumn(
            "digest", digest
        )
        reconciled = _reconcile_counts(
            archived, table.read(start, end).withColumn("digest", digest)
        )

        missing_counts = broadcast_if_small(
            reconciled.filter("n_recovered > 0").select("digest", "n_recovered")
        )
        candidates = table.unseen(
            materialize(
                archived.join(missing_counts, "digest").distinct(),
                "lacking-calls",
                compact=True,
            )
        )
        rank = F.row_number().over(Window.partitionBy("digest").orderBy("response_id"))
        missing_ids = candidates.select(
            "response_id", (rank <= F.col("n_recovered")).alias("is_missing")
        ).filter("is_missing")
        table.append(
            candidates.join(missing_ids, "response_id", "left_semi").drop(
                "digest", "n_recovered"
            )
        )

        rows_after = table.read(start, end).select(
            _utc_date(), F.lit(1).alias("n_after")
        )
        return union_all([reconciled, rows_after]).withColumn("source", F.lit(source))

    source_counts = run_concurrently(
        warehouse.spark, *[partial(backfill_source, source) for source in RAW_TABLES]
    )
    totals = [
        F.sum(column).alias(column)
        for column in ("n_archived", "n_before", "n_recovered", "n_after")
    ]
    return union_all(source_counts).groupBy("source", "utc_date").agg(*totals)


def _reconcile_counts(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Count archived calls, stored rows and missing rows per digest."""
    calls = archived.select(_utc_date(), "digest", "response_id").distinct()
    counts = (
        union_all([calls, stored.select(_utc_date(), "digest")])
        .groupBy("utc_date", "digest")
        .agg(
            F.count("response_id").alias("n_archived"),
            F.count_if(F.isnull("response_id")).alias("n_before"),
        )
        .withColumn("n_recovered", F.expr("greatest(n_archived - n_before, 0)"))
    )
    return materialize(counts, "compared-raw-rows")


def _utc_date() -> Column:
    return utc_date(F.col("collected_at")).alias("utc_date")


def _call_digest(source: str) -> Column:
    epoch_micros = F.unix_micros("collected_at")
    target = F.col(_TARGET_COLUMNS[source])
    return F.unhex(
        F.sha2(
            F.concat_ws(" ", epoch_micros, F.length(target), target, "raw_json"), 256
        )
    )
