"""Plans that run the streaming jobs to update their tables.

Given a ``landing`` folder, a plan resumes its job, processes the available files and then stops,
which suits scheduled runs. Without one, it runs a one-time backfill from the stored input table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.collection.calls import SERVICE_KEY_PATTERN
from footfall.plans.defaults import open_inputs_and_warehouse
from footfall.session import scratch_scope
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.sources.schemas import AGE_COUNTS, SEX_COUNTS
from footfall.staging.hourly import AREA_HOUR_KEYS
from footfall.streaming import calls, population
from footfall.streaming.landing import (
    MAX_BATCH_BYTES,
    StreamJob,
    backfill,
    run_available_now,
    read_landing,
)


@dataclass(frozen=True)
class StreamSourceConfig:
    """A stream's optional landing folder and maximum micro-batch size in bytes."""

    landing: str | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES

    def run(
        self,
        name: str,
        job: StreamJob,
        inputs: Inputs,
        table: str,
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Run the job on the available landing files, or backfill it from the given columns of an input table."""
        if self.landing:
            run_available_now(
                job(
                    read_landing(
                        inputs.spark, self.landing, table, self.max_batch_bytes
                    )
                )
            )
        else:
            source_df = inputs.table(table).select(*columns)
            folder = f"{inputs.warehouse.folder}/backfill/{name}"
            backfill(
                source_df, inputs.path(table), folder, table, job, self.max_batch_bytes
            )


def stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
    key_pattern: str = SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Clean, validate and store incoming population calls with exactly-once semantics."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    job = partial(
        calls.ingest, warehouse=warehouse, areas=inputs.areas, key_pattern=key_pattern
    )
    feed.run("ingest", job, inputs, "api_responses")
    staged = warehouse.table(tables.STAGED_POPULATION).read()
    return staged.drop("source", "congestion_message", *SEX_COUNTS, *AGE_COUNTS)


def stream_population_hourly(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
    settle_late: bool = False,
) -> DataFrame:
    """Update the hourly population table from a snapshot stream. ``settle_late`` also merges late-arriving data."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    job = partial(population.keep_hourly_current, warehouse=warehouse)
    feed.run("hourly-population", job, inputs, "api_responses")
    if settle_late:
        population.merge_late_snapshots(warehouse)
    output_columns = (
        "base_time",
        "response_id",
        "congestion_level",
        "population_total",
        "max_population",
    )
    return (
        warehouse.table(tables.LIVE_HOURLY)
        .read()
        .select(*AREA_HOUR_KEYS, *output_columns)
    )


def stream_nearby_population(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Update each place's hourly nearby population from a stream of population rows."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    job = partial(
        population.keep_nearby_current, warehouse=warehouse, places=inputs.places
    )
    feed.run(
        "nearby-population",
        job,
        inputs,
        "fact_population_hourly",
        population.NEARBY_COLUMNS,
    )
    return warehouse.table(tables.LIVE_NEARBY).read()


@scratch_scope()
def stream_live_index(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Update the live map from the call stream, comparing each place's current population with its historical peak."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    links = population.live_map_links(inputs.places, inputs.population, inputs.areas)
    job = partial(population.keep_map_current, warehouse=warehouse, links=links)
    feed.run("live-map", job, inputs, "api_responses")
    return warehouse.table(tables.LIVE_MAP).read()


def stream_failure_alerts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Monitor the call stream for ten-minute windows in which a service has an unusually high failure rate."""
    inputs, warehouse = open_inputs_and_warehouse(spark, tables_dir, output)
    job = partial(calls.watch_failures, warehouse=warehouse)
    feed.run("failure-alerts", job, inputs, "api_responses")
    return warehouse.table(tables.FAILURE_ALERTS).read()
