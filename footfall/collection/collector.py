"""Collection runs: call the manifest targets and write to the call log, the archive and the raw tables.

Each call is logged as soon as it is made, and all other outputs are derived from the log. This makes
runs idempotent: rerunning a complete or partial run with the same run time repeats no logged call
and writes no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.collection import calls, planning
from footfall.collection.planning import (
    PLACE_MAX_AGE,
    Endpoints,
    targets,
    with_requests,
)
from footfall.collection.raw import RAW_TABLES, store_calls
from footfall.functions.clock import timestamp_literal
from footfall.session import scratch_scope, run_concurrently, stored_step
from footfall.sources import tables
from footfall.sources.archive import Archive
from footfall.sources.transport import Transport
from footfall.sources.warehouse import Warehouse, empty_dataframe
from footfall.staging import city

TARGET_COLUMNS = ["manifest_id", "ordinal", "source", "name"]


@dataclass(frozen=True)
class RunConfig:
    """Configuration for one collection run: the target warehouse, run timestamp and request settings."""

    warehouse: Warehouse
    time: datetime
    transport: Transport
    endpoints: Endpoints = Endpoints()
    key_pattern: str = calls.SERVICE_KEY_PATTERN

    @scratch_scope()
    def collect(self, work: DataFrame, *raw_sources: str) -> DataFrame:
        """Execute and log a call per work item, archive successful responses and store failures.

        Responses from ``raw_sources`` are also loaded into their raw tables. Returns the logged calls
        for the work items, with their ``outcome``.
        """
        call_log = self.warehouse.table(tables.RECORDED_CALLS)
        response_ids = work.select(_response_id(work, self.time))
        is_rerun = call_log.is_loaded() and not self.logged().isEmpty()
        if is_rerun:
            work = work.select("*", _response_id(work, self.time)).join(
                self.logged(), "response_id", "left_anti"
            )
        responses = _execute_calls(
            work, self.time, self.transport, self.endpoints, self.key_pattern
        ).drop("outcome")
        responses = responses.unionByName(
            empty_dataframe(responses.sparkSession, call_log.schema),
            allowMissingColumns=True,
        )
        # Avoid a shuffle after the calls, so that losing an executor cannot rerun a completed task.
        call_log.append(
            responses.withColumn("run_id", F.xxhash64("collected_at", "manifest_id")),
            balanced=True,
        )

        logged_calls = (
            self.logged().join(response_ids, "response_id", "left_semi")
            if is_rerun
            else self.logged()
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: Archive.of(self.warehouse).append(
                logged_calls.filter(F.col("outcome") == "ok")
            ),
            lambda: store_calls(self.warehouse, logged_calls, raw_sources),
        )
        return logged_calls

    def logged(self) -> DataFrame:
        """Return the calls logged with this run's timestamp, with their ``outcome``."""
        run_date = self.time.astimezone(timezone.utc).date()
        daily_calls = self.warehouse.table(tables.RECORDED_CALLS).read(
            run_date, run_date
        )
        outcome = F.when(_is_logged_ok(), "ok").otherwise(calls.classify_outcome())
        return daily_calls.filter(
            F.col("collected_at") == timestamp_literal(self.time)
        ).withColumn("outcome", outcome)


@stored_step
def fetch(
    work: DataFrame,
    run_time: datetime,
    transport: Transport,
    endpoints: Endpoints = Endpoints(),
    key_pattern: str = calls.SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Execute one call per work item without a warehouse; return the calls with outcomes and keys redacted.

    Responses are materialized eagerly so that downstream steps do not call the services again.
    """
    return _execute_calls(work, run_time, transport, endpoints, key_pattern)


def run_collection(
    manifests: DataFrame,
    run_time: datetime,
    output_folder: str,
    transport: Transport,
    endpoints: Endpoints = Endpoints(),
    key_pattern: str = calls.SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Call every target, archive and load successful payloads, and store failures.

    ``output_folder`` is a warehouse with the archive in its ``archive`` subfolder. A failed target
    never blocks the others. Returns one report row per manifest, including those without targets.
    """
    warehouse = Warehouse(manifests.sparkSession, output_folder)
    fetched = RunConfig(warehouse, run_time, transport, endpoints, key_pattern).collect(
        targets(manifests), *RAW_TABLES
    )
    is_ok = F.col("outcome") == "ok"
    results = fetched.groupBy("manifest_id").agg(
        F.count_if(is_ok & (F.col("source") == calls.PLACE_SEARCH)).alias("places_ok"),
        F.count_if(is_ok & (F.col("source") == calls.AREA_POPULATION)).alias(
            "population_ok"
        ),
        calls.collect_ordered_failures(F.col("name")).alias("failed_names"),
    )
    return (
        manifests.select("manifest_id")
        .join(results, "manifest_id", "left")
        .join(
            _count_archived_payloads(Archive.of(warehouse), run_time),
            "manifest_id",
            "left",
        )
        .select(
            "manifest_id",
            *[
                F.coalesce(column, F.lit(0)).alias(column)
                for column in ("places_ok", "population_ok", "n_archived")
            ],
            F.coalesce("failed_names", F.array()).alias("failed_names"),
            calls.derive_run_status("failed_names").alias("status"),
        )
    )


def run_with_cache(
    manifests: DataFrame, run: RunConfig, max_age: timedelta = PLACE_MAX_AGE
) -> DataFrame:
    """Call every area, and each distinct search that did not succeed in an earlier run within ``max_age``.

    Returns every target with its call's ``outcome`` (or ``skipped``) and ``http_status``, plus its
    ``last_success`` in the call log across all collectors, up to and including this run.
    """
    call_log = run.warehouse.table(tables.RECORDED_CALLS)
    collected_at = F.col("collected_at")
    now = run.time.astimezone(timezone.utc)
    recent = call_log.read((now - max_age).date(), now.date()).filter(
        collected_at > timestamp_literal(now - max_age)
    )
    cached = recent.filter(
        (collected_at < timestamp_literal(now))
        & (F.col("source") == calls.PLACE_SEARCH)
        & _is_logged_ok()
    )
    work = targets(manifests)
    fetched = run.collect(
        planning.drop_cached_searches(work, cached.select("name").distinct()),
        *RAW_TABLES,
    )

    successes = call_log.read(end=now.date()).filter(
        (collected_at <= timestamp_literal(now)) & _is_logged_ok()
    )
    last_successes = successes.groupBy("source", "name").agg(
        F.max(collected_at).alias("last_success")
    )
    return (
        work.join(fetched, TARGET_COLUMNS, "left")
        .join(last_successes, ["source", "name"], "left")
        .fillna({"outcome": "skipped"})
        .select(
            timestamp_literal(now).alias("run_time"),
            *TARGET_COLUMNS,
            "outcome",
            "http_status",
            "last_success",
        )
    )


def run_city_collection(manifests: DataFrame, run: RunConfig) -> DataFrame:
    """Call the combined city service for every listed area and append the response sections to staging.

    Returns every target with its ``url`` and ``outcome``. Successful calls also have the response's
    ``area_id`` and the number of rows stored per section.
    """
    fetched = run.collect(planning.plan_city_targets(manifests))
    is_ok = F.col("outcome") == "ok"
    context_table = run.warehouse.table(tables.CITY_CONTEXT)
    context_table.append_unseen(city.explode_sections(fetched.filter(is_ok)))

    by_response = (
        context_table.read()
        .join(fetched, "response_id", "left_semi")
        .groupBy("response_id")
    )
    counts = by_response.agg(
        *(
            F.count_if(F.col("section") == section).alias(section)
            for section in city.SECTIONS
        )
    )
    detail_columns = {
        "area_id": city.extract_area_id(),
        **{f"n_{section}": F.zeroifnull(section) for section in city.SECTIONS},
    }
    report = fetched.join(counts, "response_id", "left")
    report = report.withColumns(
        {name: F.when(is_ok, value) for name, value in detail_columns.items()}
    )
    return with_requests(report, run.endpoints).select(
        "manifest_id", "ordinal", "name", "url", "outcome", *detail_columns
    )


def _get_target_columns(work: DataFrame) -> list[str]:
    """Return the target columns present in ``work``; items without a manifest have only a source and a name."""
    return [name for name in TARGET_COLUMNS if name in work.columns]


def _response_id(work: DataFrame, run_time: datetime) -> Column:
    return F.xxhash64(timestamp_literal(run_time), *_get_target_columns(work)).alias(
        "response_id"
    )


def _is_logged_ok() -> Column:
    """Check whether a logged call succeeded. Failures always log an error, so the body need not be read."""
    return F.isnull("error")


def _execute_calls(
    work: DataFrame,
    run_time: datetime,
    transport: Transport,
    endpoints: Endpoints,
    key_pattern: str,
) -> DataFrame:
    responses = transport(
        with_requests(work.select(_get_target_columns(work)), endpoints)
    ).select(
        _response_id(work, run_time),
        *_get_target_columns(work),
        timestamp_literal(run_time).alias("collected_at"),
        "http_status",
        F.col("answer").alias("body"),
        "error",
    )
    return calls.with_outcome(responses, key_pattern)


def _count_archived_payloads(archive: Archive, run_time: datetime) -> DataFrame:
    """Count a run's archived payloads per manifest, reading only that hour's partitions."""
    run_time_utc = run_time.astimezone(timezone.utc)
    return (
        archive.read(tuple(RAW_TABLES), run_time_utc.date(), run_time_utc.date())
        .filter(
            (F.col("hour") == f"{run_time_utc:%H}")
            & (F.col("collected_at") == timestamp_literal(run_time_utc))
        )
        .groupBy("manifest_id")
        .agg(F.count("*").alias("n_archived"))
    )
