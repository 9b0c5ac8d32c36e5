"""The end-to-end pipeline: from API calls through the raw, staging and dimension tables to the index.

Every table ingests calls idempotently by id. Input may therefore grow, overlap or arrive late between
runs, and an interrupted run can simply be restarted.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.collection.calls import (
    AREA_POPULATION,
    PLACE_DETAILS,
    PLACE_SEARCH,
    SERVICE_KEY_PATTERN,
    with_outcome,
)
from footfall.collection.raw import new_calls, store_calls
from footfall.mart.enrichment import ContextFeeds, add_context
from footfall.mart.nearby import RADIUS_M, nearby_days
from footfall.mart.popularity import score, overwrite_index
from footfall.session import materialize, scratch_scope, run_concurrently
from footfall.sources import tables
from footfall.sources.archive import Archive
from footfall.sources.warehouse import Warehouse
from footfall.staging import places, population
from footfall.staging.hourly import AREA_HOUR_KEYS
from footfall.staging.population import FeedLayout
from footfall.staging.public_feed import merge_csv_lines


@scratch_scope()
def run_flow(
    warehouse: Warehouse,
    calls: DataFrame,
    areas: DataFrame,
    radius_m: float = RADIUS_M,
    key_pattern: str = SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Process new calls through all layers and return the stored index table.

    The mart tables are rebuilt from staging alone, so no other feed may be loaded into this
    warehouse. Otherwise, use :func:`update`.
    """
    with new_calls(
        with_outcome(calls, key_pattern), warehouse.table(tables.STAGED_CALLS)
    ) as unprocessed_calls:
        _stage_calls(warehouse, unprocessed_calls, areas, FeedLayout())
    staged_places, snapshots = (
        warehouse.table(spec).read()
        for spec in (tables.STAGED_PLACES, tables.STAGED_POPULATION)
    )
    hourly = population.to_fact_rows(
        population.get_latest_snapshots(snapshots, *AREA_HOUR_KEYS)
    )
    master, facts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            tables.PLACES, places.build_master_from_staged(staged_places)
        ),
        lambda: warehouse.store(tables.POPULATION, hourly),
    )
    return overwrite_index(
        warehouse.table(tables.POPULARITY), score(nearby_days(master, facts, radius_m))
    )


@scratch_scope()
def update(
    warehouse: Warehouse,
    run_time: datetime,
    calls: DataFrame,
    csv_lines: DataFrame | None,
    areas: DataFrame,
    context: ContextFeeds,
    layout: FeedLayout = FeedLayout(),
    radius_m: float = RADIUS_M,
    key_pattern: str = SERVICE_KEY_PATTERN,
) -> DataFrame:
    """Merge new calls and CSV lines into the master and fact tables, and rebuild the enriched index.

    Rows from other feeds are preserved. Failed calls, unusable records and malformed lines are
    quarantined in separate tables. Returns the stored index table.
    """
    with new_calls(
        with_outcome(calls, key_pattern), warehouse.table(tables.MERGED_CALLS)
    ) as unprocessed_calls:
        snapshots = _stage_calls(warehouse, unprocessed_calls, areas, layout)
        run_concurrently(
            warehouse.spark,
            lambda: places.rebuild_master(warehouse),
            lambda: population.merge_into_fact(warehouse, snapshots),
        )
    if csv_lines is not None:
        merge_csv_lines(warehouse, csv_lines, areas, run_time, layout.zone)

    master = warehouse.table(tables.PLACES).read()
    facts = warehouse.table(tables.POPULATION).read()
    days = materialize(
        nearby_days(master, facts, radius_m), "nearby-days", compact=True
    )
    scored = add_context(score(days), master, facts, context)
    return overwrite_index(warehouse.table(tables.POPULARITY), scored, run_time)


def update_from_archive(
    warehouse: Warehouse,
    areas: DataFrame,
    context: ContextFeeds,
    start: date | None = None,
    end: date | None = None,
    layout: FeedLayout = FeedLayout(),
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Run :func:`update` on the payloads archived within a UTC date range. Supports both archive layouts."""
    payloads = Archive.of(warehouse).read_any_layout(
        [PLACE_SEARCH, PLACE_DETAILS, AREA_POPULATION], start, end
    )
    response_id = F.coalesce(
        "response_id", F.xxhash64("source", "name", "collected_at")
    )
    calls = payloads.withColumns(
        {
            "response_id": response_id,
            "http_status": F.lit(200),
            "error": F.lit("unreadable"),
        }
    )
    return update(
        warehouse,
        datetime.now(timezone.utc),
        calls,
        None,
        areas,
        context,
        layout,
        radius_m,
    )


def _stage_calls(
    warehouse: Warehouse,
    classified_calls: DataFrame,
    areas: DataFrame,
    layout: FeedLayout,
) -> DataFrame:
    """Append calls with an ``outcome`` to the raw and staging tables, and return their snapshots with locations.

    Calls stay in the order they were recorded, so an initial load of the full history needs no shuffle.
    """

    def get_successful_calls(*sources: str) -> DataFrame:
        return classified_calls.filter(
            (F.col("outcome") == "ok") & F.col("source").isin(*sources)
        )

    parsed_places = places.parse_places(
        get_successful_calls(PLACE_SEARCH, PLACE_DETAILS)
    )
    snapshots, *_ = run_concurrently(
        warehouse.spark,
        lambda: population.load_staging(
            warehouse,
            get_successful_calls(AREA_POPULATION),
            areas,
            layout,
            in_time_order=True,
        ),
        lambda: warehouse.table(tables.STAGED_PLACES).append_unseen(parsed_places),
        lambda: store_calls(warehouse, classified_calls, in_time_order=True),
    )
    return snapshots
