"""Exactly-once writes of micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.session import scratch_scope
from footfall.sources.warehouse import BatchId, Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> DataStreamWriter:
    """Return an unstarted stream writer that calls ``process_batch`` with each micro-batch and its load id.

    After a restart Spark replays the unfinished batch under the same id, and tables that already committed
    it skip it. The checkpoint is stored inside the warehouse because it is only valid with those tables.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, BatchId(name, batch_id))

    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.folder}/progress/{name}"
    ).foreachBatch(run_batch)
