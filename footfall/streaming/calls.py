"""Streaming jobs for API calls: ingestion and failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.collection.calls import (
    AREA_POPULATION,
    SERVICE_KEY_PATTERN,
    classify_outcome,
    with_outcome,
)
from footfall.collection.raw import new_calls, store_calls
from footfall.functions.clock import window_start
from footfall.operators.joins import union_all
from footfall.session import materialize, run_concurrently
from footfall.sources import tables
from footfall.sources.warehouse import BatchId, Warehouse
from footfall.staging.population import FeedLayout, load_staging
from footfall.streaming.batches import for_each_batch


def ingest(
    calls: DataFrame,
    warehouse: Warehouse,
    areas: DataFrame,
    layout: FeedLayout = FeedLayout(),
    key_pattern: str = SERVICE_KEY_PATTERN,
) -> DataStreamWriter:
    """Ingest each call exactly once, even if it arrives late or is redelivered.

    Failed calls go to the dead-letter table. Successful population calls go to the raw table and, as
    typed snapshots, to staging.
    """
    ingested_table = warehouse.table(tables.INGESTED_CALLS)

    def process_batch(batch: DataFrame, _: BatchId) -> None:
        with new_calls(
            with_outcome(batch, key_pattern), ingested_table
        ) as unseen_calls:
            population_calls = unseen_calls.filter(
                (F.col("outcome") == "ok") & (F.col("source") == AREA_POPULATION)
            )
            run_concurrently(
                batch.sparkSession,
                lambda: store_calls(warehouse, unseen_calls, [AREA_POPULATION]),
                lambda: load_staging(warehouse, population_calls, areas, layout),
            )

    return for_each_batch(calls, warehouse, "ingest", process_batch)


def update_window_counts(
    counts: DataFrame, classified_calls: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Add calls with a boolean ``failed`` column to the counts per source and tumbling window."""
    increments = classified_calls.select(
        "source",
        window_start(F.col("collected_at"), window_seconds).alias("window_start"),
        F.lit(1).alias("n_calls"),
        F.col("failed").cast("long").alias("n_failed"),
    )
    return (
        union_all([counts, increments])
        .groupBy("source", "window_start")
        .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_failed").alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_calls"))
    )


def watch_failures(
    calls: DataFrame, warehouse: Warehouse, min_failed: int = 3, min_rate: float = 0.2
) -> DataStreamWriter:
    """Maintain the alert table of ten-minute windows that reach both the failure count and rate thresholds.

    Counts for all windows are stored in a separate table, so an arbitrarily late call can raise or
    clear an alert without reprocessing earlier calls.
    """
    seen_table, counts_table, alerts_table = map(
        warehouse.table,
        (tables.WATCHED_CALLS, tables.CALL_WINDOWS, tables.FAILURE_ALERTS),
    )
    meets_thresholds = (F.col("n_failed") >= min_failed) & (
        F.col("failure_rate") >= min_rate
    )

    def process_batch(batch: DataFrame, load_id: BatchId) -> None:
        classified_calls = batch.select(
            "response_id",
            "collected_at",
            "source",
            (classify_outcome() != "ok").alias("failed"),
        )
        dates = seen_table.partitions_of(batch)
        unseen_calls = materialize(
            seen_table.unseen(classified_calls, dates).distinct(), "judged-calls"
        )
        counts_table.replace_partitions(
            update_window_counts(counts_table.read_partitions(dates), unseen_calls),
            dates,
            load_id,
        )
        alerts = counts_table.read_partitions(dates).filter(meets_thresholds)
        # Write the ids after the counts, so a batch interrupted in between sees the same calls as new on replay.
        run_concurrently(
            batch.sparkSession,
            lambda: alerts_table.replace_partitions(
                alerts, dates, load_id, balanced=True
            ),
            lambda: seen_table.append(
                unseen_calls.select("response_id", "collected_at"),
                load_id,
                balanced=True,
            ),
        )

    return for_each_batch(calls, warehouse, "failure-alerts", process_batch)
