"""Plans for collecting API payloads and maintaining the raw layer."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.collection import (
    calls,
    collector,
    details,
    discovery,
    planning,
    raw,
    retention,
)
from footfall.collection.planning import Endpoints
from footfall.functions.clock import timestamp_literal
from footfall.mart.nearby import RADIUS_M
from footfall.operators.joins import union_all
from footfall.plans.defaults import (
    DEFAULT_NOW,
    SCHEDULED_RUNS,
    open_seeded_warehouse,
    open_warehouse,
)
from footfall.plans.views import load_calls
from footfall.session import materialize
from footfall.sources import tables
from footfall.sources.archive import Archive, ManagedArchive
from footfall.sources.inputs import Inputs
from footfall.sources.transport import (
    MAX_CONCURRENCY,
    HttpTransport,
    RecordedTransport,
    Transport,
)

# The environment variable that holds the API key for each live source.
API_KEY_ENV_VARS = {
    calls.PLACE_SEARCH: "FOOTFALL_PLACES_KEY",
    calls.PLACE_DETAILS: "FOOTFALL_PLACES_KEY",
    calls.AREA_POPULATION: "FOOTFALL_POPULATION_KEY",
    calls.CITY_DATA: "FOOTFALL_POPULATION_KEY",
}


def collection_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the collector manifests into numbered targets, place searches first."""
    return planning.targets(Inputs(spark, tables_dir).manifests)


def request_plan(
    spark: SparkSession, tables_dir: str, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """List every collection target with its exact API request."""
    return planning.with_requests(collection_targets(spark, tables_dir), endpoints)


def place_refresh_due(
    spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """List the place searches due for a refresh, so that none is billed twice in a week."""
    inputs = Inputs(spark, tables_dir)
    return planning.find_due_searches(inputs.manifests, inputs.calls, now)


def place_details_plan(
    spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Plan the weekly details requests for stored places with stale data."""
    inputs = Inputs(spark, tables_dir)
    requests = planning.with_requests(
        planning.find_due_details(inputs.places, inputs.calls, now)
    )
    return requests.select(
        F.col("name").alias("place_id"), "last_refreshed", "url", "field_mask"
    )


def nearby_search_plan(
    spark: SparkSession,
    tables_dir: str,
    radius_m: float = RADIUS_M,
    min_places: int = 3,
    place_types: Sequence[str] = discovery.DEFAULT_PLACE_TYPES,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Plan a search around each area with too few nearby places in the place master."""
    inputs = Inputs(spark, tables_dir)
    return discovery.plan_nearby_searches(
        inputs.places, inputs.areas, radius_m, min_places, place_types, endpoints
    )


def api_fetch(
    spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run the collector by replaying recorded calls for every target, without loading any table."""
    inputs = Inputs(spark, tables_dir)
    return collector.fetch(
        planning.targets(inputs.manifests), now, RecordedTransport(inputs.calls)
    )


def live_api_fetch(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    endpoints: Endpoints = Endpoints(),
    max_concurrency: int = MAX_CONCURRENCY,
) -> DataFrame:
    """Call the live APIs for every target and log the calls. Targets with no API key fail without a request."""
    run_config = collector.RunConfig(
        open_warehouse(spark, output),
        _utc_now(),
        _build_live_transport(max_concurrency),
        endpoints,
    )
    responses = run_config.collect(collection_targets(spark, tables_dir))
    return responses.select(
        "manifest_id", "ordinal", "source", "name", "http_status", "outcome", "error"
    )


def collection_run(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    now: datetime | None = None,
    endpoints: Endpoints = Endpoints(),
    max_concurrency: int = MAX_CONCURRENCY,
) -> DataFrame:
    """Run every collector once, live or on recorded calls: archive, load the raw tables and report."""
    inputs = Inputs(spark, tables_dir)
    default_now, transport = _resolve_time_and_transport(inputs, live, max_concurrency)
    folder = open_warehouse(spark, output).folder
    return collector.run_collection(
        inputs.manifests, now or default_now, folder, transport, endpoints
    )


def scheduled_collection(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    run_times: Sequence[datetime] | None = None,
    cache_days: float = planning.PLACE_MAX_AGE.days,
    endpoints: Endpoints = Endpoints(),
    max_concurrency: int = MAX_CONCURRENCY,
) -> DataFrame:
    """Run the collectors, live or on recorded calls, skipping place searches that are still cached."""
    inputs = Inputs(spark, tables_dir)
    warehouse = open_warehouse(spark, output)

    def run_at(run_time: datetime) -> DataFrame:
        recorded_transport = RecordedTransport(
            inputs.calls.filter(F.col("collected_at") <= timestamp_literal(run_time))
        )
        run_config = collector.RunConfig(
            warehouse,
            run_time,
            _build_live_transport(max_concurrency) if live else recorded_transport,
            endpoints,
        )
        return collector.run_with_cache(
            inputs.manifests, run_config, timedelta(days=cache_days)
        )

    return union_all(
        [
            run_at(run_time)
            for run_time in sorted(
                set(run_times or ([_utc_now()] if live else SCHEDULED_RUNS))
            )
        ]
    )


def city_collection(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    now: datetime | None = None,
    endpoints: Endpoints = Endpoints(),
    max_concurrency: int = MAX_CONCURRENCY,
) -> DataFrame:
    """Query the combined city API for every listed area and store its weather, event, traffic and commerce data."""
    inputs = Inputs(spark, tables_dir)
    default_now, transport = _resolve_time_and_transport(inputs, live, max_concurrency)
    run_config = collector.RunConfig(
        open_warehouse(spark, output), now or default_now, transport, endpoints
    )
    return collector.run_city_collection(inputs.manifests, run_config)


def place_details_refresh(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    now: datetime | None = None,
    endpoints: Endpoints = Endpoints(),
    max_concurrency: int = MAX_CONCURRENCY,
) -> DataFrame:
    """Refresh stale place details, live or from recorded calls, and merge them into the place master."""
    inputs = Inputs(spark, tables_dir)
    default_now, transport = _resolve_time_and_transport(inputs, live, max_concurrency)
    warehouse = open_seeded_warehouse(inputs, output, tables.PLACES)
    return details.refresh_details(
        warehouse, inputs.calls, now or default_now, transport, endpoints
    )


def response_routing(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    key_pattern: str = calls.SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Classify calls by outcome and dead-letter the failures with their reason, redacting API keys."""
    classified_calls = materialize(
        calls.classify_and_deduplicate(Inputs(spark, tables_dir).calls, key_pattern),
        "routed-calls",
    )
    open_warehouse(spark, output).table(tables.FAILED_CALLS).append_unseen(
        calls.build_dead_letters(classified_calls)
    )
    return classified_calls.select("response_id", "source", "name", "outcome", "error")


def collection_run_report(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize every recorded or logged run: successes by source, failed targets and overall status."""
    return calls.build_run_reports(load_calls(Inputs(spark, tables_dir), warehouse))


def places_raw_ingest(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the successful place searches to their raw table, tagged with the first result's id."""
    warehouse = open_warehouse(spark, output)
    searches = calls.filter_ok_calls(
        Inputs(spark, tables_dir).calls, calls.PLACE_SEARCH
    )
    raw.append_raw(warehouse, searches, calls.PLACE_SEARCH, load_id)
    return warehouse.table(tables.PLACES_RAW).read()


def population_raw_ingest(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    second_load_from: datetime = datetime(2025, 3, 3, 3, tzinfo=timezone.utc),
) -> DataFrame:
    """Append the successful population calls to their raw table in two batches, without parsing the payloads."""
    warehouse = open_warehouse(spark, output)
    is_recent = F.col("collected_at") >= timestamp_literal(second_load_from)
    for batch_filter in (~is_recent, is_recent):
        batch = calls.filter_ok_calls(
            Inputs(spark, tables_dir).calls.filter(batch_filter), calls.AREA_POPULATION
        )
        raw.append_raw(warehouse, batch, calls.AREA_POPULATION, in_time_order=True)
    return warehouse.table(tables.POPULATION_RAW).read()


def raw_zone_write(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every successful payload, partitioned by source, date and hour, and read the archive back."""
    archived = _populate_archive(
        Archive.of(open_warehouse(spark, output)), tables_dir
    ).read()
    return archived.selectExpr(
        "response_id",
        "source",
        "date AS utc_date",
        "hour AS utc_hour",
        "object_key",
        "body",
    )


def raw_zone_replay(
    spark: SparkSession,
    tables_dir: str,
    archive: str | None = None,
    sources: Sequence[str] = tuple(raw.RAW_TABLES),
    start: date = date(2025, 2, 23),
    end: date = date(2025, 3, 2),
) -> DataFrame:
    """Rebuild a date range's raw rows from archive files alone. Defaults to a new archive of all calls."""
    return raw.replay_archive(
        _open_archive(spark, tables_dir, archive), sources, start, end
    )


def raw_retention(
    spark: SparkSession,
    tables_dir: str,
    archive: str | None = None,
    now: datetime = DEFAULT_NOW,
    days: int = retention.RETENTION_DAYS,
    preview: bool = False,
) -> DataFrame:
    """Apply or preview the expiry of old payloads and return a report. Defaults to a new archive of all calls."""
    expiry_fn = retention.preview_expiry if preview else retention.apply_expiry
    report = expiry_fn(_open_archive(spark, tables_dir, archive), now, days)
    # A managed archive physically deletes expired payloads, so there are no hidden rows or folders to free.
    return report if archive else report.drop("n_hidden", "folders_to_free")


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _build_live_transport(max_concurrency: int) -> Transport:
    api_keys = {
        source: os.environ.get(env_var, "")
        for source, env_var in API_KEY_ENV_VARS.items()
    }
    return HttpTransport(api_keys, max_concurrency)


def _resolve_time_and_transport(
    inputs: Inputs, live: bool, max_concurrency: int
) -> tuple[datetime, Transport]:
    """Return the default run time and the transport for a live run or a replay of recorded calls."""
    if live:
        return _utc_now(), _build_live_transport(max_concurrency)
    return DEFAULT_NOW, RecordedTransport(inputs.calls)


def _open_archive(spark: SparkSession, tables_dir: str, folder: str | None) -> Archive:
    return (
        Archive(spark, folder)
        if folder
        else _populate_archive(ManagedArchive(spark), tables_dir)
    )


def _populate_archive(archive: Archive, tables_dir: str) -> Archive:
    archive.append(calls.get_distinct_payloads(Inputs(archive.spark, tables_dir).calls))
    return archive
