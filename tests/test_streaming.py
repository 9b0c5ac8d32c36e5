"""Tests for streaming jobs under duplicate delivery, late-arriving data and mid-batch failures."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.plans.definitions import load_sql_definition
from footfall.plans.streaming import StreamSourceConfig, stream_nearby_population
from footfall.sources import tables
from footfall.streaming import calls, population
from footfall.streaming.landing import run_available_now, read_landing
from tests.comparison import assert_matches_sql
from tests.rows import (
    parse_utc,
    make_api_call,
    get_file_mtimes,
    make_df,
    make_population_row,
    point,
    make_population_call,
    values,
)
from tests.stops import stop_at


class LandingFolder:
    """A landing folder for one input table, with a helper to append test rows to its stream."""

    def __init__(self, spark, folder, table: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.stream = read_landing(spark, self.folder, table)

    def deliver(self, *rows: dict) -> None:
        make_df(self.spark, self.table, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing", "api_responses")


def test_ingest_is_exactly_once_after_mid_batch_failure(spark, warehouse, landing):
    job = calls.ingest(landing.stream, warehouse, make_df(spark, "dim_area", []))
    successful_call = make_population_call(
        1, "2025-03-03 10:00", "2025-03-03 09:55", 10
    )
    # The service key is a dummy value.
    failed_call = make_api_call(
        2,
        "seoul_population",
        "x",
        "2025-03-03 10:00",
        None,
        http_status=500,
        error="key FAKEKEYmadeup",
    )
    landing.deliver(successful_call, successful_call, failed_call)
    with stop_at(tables.STAGED_POPULATION):
        run_available_now(job)

    landing.deliver(
        failed_call,
        successful_call,
        make_population_call(3, "2024-01-01 10:00", "2024-01-01 09:55", 30),
    )
    run_available_now(job)
    assert values(
        warehouse.read("stg_population"), "response_id", "population_total"
    ) == [(1, 10), (3, 30)]
    assert warehouse.table(tables.POPULATION_RAW).read().count() == 2
    assert values(warehouse.read("failed_calls"), "error") == [("key ***",)]


def test_late_calls_trigger_and_clear_alert(warehouse, landing):
    job = calls.watch_failures(landing.stream, warehouse)
    failures = [
        make_api_call(n, "s", "x", "2025-03-03 10:09:59", None, http_status=None)
        for n in range(3)
    ]
    successes = [
        make_api_call(n, "s", "x", "2025-03-03 10:00", {}) for n in range(3, 16)
    ]

    def process_and_get_alerts(*rows: dict) -> list[tuple]:
        landing.deliver(*rows)
        run_available_now(job)
        return values(warehouse.read("failure_alerts"))

    assert (
        process_and_get_alerts(
            *failures[:2], *failures[:2], make_api_call(99, "s", "x", "2025-03-05", {})
        )
        == []
    )
    assert process_and_get_alerts(*failures, *successes[:12]) == [
        ("s", parse_utc("2025-03-03 10:00"), 15, 3, 0.2)
    ]
    assert process_and_get_alerts(*successes) == []


@pytest.mark.parametrize(
    "table", [tables.CALL_WINDOWS, tables.FAILURE_ALERTS, tables.WATCHED_CALLS]
)
def test_alerts_count_each_call_once_after_failure_at_any_write(
    warehouse, landing, table
):
    job = calls.watch_failures(landing.stream, warehouse)
    failures = [
        make_api_call(n, "s", "x", "2025-03-03 10:00", None, http_status=500)
        for n in range(3)
    ]
    landing.deliver(*failures)
    with stop_at(table):
        run_available_now(job)
    run_available_now(job)
    assert values(warehouse.read("failure_alerts"), "n_calls", "n_failed") == [(3, 3)]
    assert values(warehouse.read("watched_calls"), "response_id") == [(0,), (1,), (2,)]


def test_hourly_table_upserts_revisions_and_quarantines_late_snapshots(
    warehouse, landing
):
    job = population.keep_hourly_current(landing.stream, warehouse)
    late_call = make_population_call(
        3, "2025-03-03 11:30:00.000001", "2025-03-03 10:55", 30
    )
    landing.deliver(
        make_population_call(2, "2025-03-03 11:30", "2025-03-03 10:50", 20), late_call
    )
    run_available_now(job)
    landing.deliver(
        make_population_call(1, "2025-03-03 10:51", "2025-03-03 10:50", 10), late_call
    )
    run_available_now(job)
    assert values(
        warehouse.table(tables.LIVE_HOURLY).read(), "base_hour", "population_total"
    ) == [(19, 20)]
    assert values(warehouse.table(tables.LATE_SNAPSHOTS).read(), "response_id") == [
        (3,)
    ]

    population.merge_late_snapshots(warehouse)
    assert values(
        warehouse.table(tables.LIVE_HOURLY).read(), "base_hour", "population_total"
    ) == [(19, 30)]


def test_replayed_batch_is_skipped_but_duplicate_row_is_counted(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "landing", "fact_population_hourly")
    places_df = make_df(
        spark, "dim_place", [{"place_id": "P1", "lng": 127.0, "lat": 37.5}]
    )
    job = population.keep_nearby_current(landing.stream, warehouse, places_df)
    row = make_population_row("A1", "2025-03-03", 9, 10, geom=point(127.0, 37.5))
    landing.deliver(row)
    with stop_at(tables.LIVE_NEARBY, published=True):
        run_available_now(job)
    landing.deliver(row)
    run_available_now(job)
    assert values(warehouse.table(tables.LIVE_NEARBY).read()) == [
        ("P1", None, date(2025, 3, 3), 9, 20)
    ]


def test_live_map_ignores_stale_snapshots(spark, warehouse, landing):
    links_df = make_df(
        spark,
        "place_id string, area_id string, peak_population long",
        [("P1", "A1", 40), ("P1", "A2", 40)],
    )
    job = population.keep_map_current(landing.stream, warehouse, links_df)
    landing.deliver(make_population_call(1, "2025-03-03 10:21", "2025-03-03 10:20", 50))
    run_available_now(job)
    landing.deliver(
        make_population_call(2, "2025-03-03 10:31", "2025-03-03 10:10", 99),
        make_population_call(3, "2025-03-03 10:41", "2025-03-03 10:40", "n/a"),
        make_population_call(
            4, "2025-03-03 10:01", "2025-03-03 10:00", 10, area_id="A2"
        ),
    )
    run_available_now(job)
    assert values(warehouse.read("live_map")) == [
        ("P1", 2, 60, parse_utc("2025-03-03 10:00"), 40, 150.0)
    ]


def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, warehouse, awkward_tables
):
    with stop_at(tables.LIVE_NEARBY, published=True):
        stream_nearby_population(spark, awkward_tables, warehouse.folder)
    for _ in range(2):
        nearby_df = stream_nearby_population(spark, awkward_tables, warehouse.folder)
        assert (
            assert_matches_sql(
                nearby_df, load_sql_definition("nearby_population"), awkward_tables
            )
            > 0
        )
        assert warehouse.table(tables.LIVE_NEARBY).version() == 3


def test_backfill_reads_folder_in_place_in_size_limited_batches(
    spark, warehouse, tmp_path
):
    place = {"place_id": "P1", "lng": 127.0, "lat": 37.5}
    make_df(spark, "dim_place", [place]).write.parquet(
        str(tmp_path / "dim_place.parquet")
    )
    source_folder = LandingFolder(
        spark, tmp_path / "fact_population_hourly.parquet", "fact_population_hourly"
    )
    for population_total in (1, 20, 300, 4_000):
        source_folder.deliver(
            make_population_row(
                "A1", "2025-03-03", 9, population_total, geom=point(127.0, 37.5)
            )
        )
    for _ in range(2):
        nearby_df = stream_nearby_population(
            spark,
            str(tmp_path),
            warehouse.folder,
            StreamSourceConfig(max_batch_bytes=1),
        )
        assert values(nearby_df, "population_500m") == [(4_321,)]
    assert warehouse.table(tables.LIVE_NEARBY).version() == 4 and not get_file_mtimes(
        f"{warehouse.folder}/backfill"
    )


def test_hourly_upsert_rewrites_only_affected_hour(warehouse, landing):
    job = population.keep_hourly_current(landing.stream, warehouse)
    hourly_table = warehouse.table(tables.LIVE_HOURLY)
    landing.deliver(
        *(
            make_population_call(n, f"2025-03-03 0{n}:10", f"2025-03-03 0{n}:05", 7)
            for n in range(4)
        )
    )
    run_available_now(job)
    files_before = set(hourly_table.read().inputFiles())
    landing.deliver(make_population_call(9, "2025-03-03 03:20", "2025-03-03 03:15", 8))
    run_available_now(job)
    assert (
        len(files_before) == 4
        and len(files_before & set(hourly_table.read().inputFiles())) == 3
    )
    assert values(
        hourly_table.read(date(2025, 3, 3), date(2025, 3, 3)), "population_total"
    ) == [(7,), (7,), (7,), (8,)]


def test_live_map_rewrites_only_partitions_affected_by_changed_areas(
    spark, warehouse, landing
):
    links_df = make_df(
        spark,
        "place_id string, area_id string, peak_population long",
        [("P1", "A1", 40), ("P2", "A2", 40)],
    )
    live_map = warehouse.table(tables.LIVE_MAP)
    landing.deliver(
        *(
            make_population_call(
                n, "2025-03-03 10:01", "2025-03-03 10:00", 10, area_id=f"A{n}"
            )
            for n in (1, 2)
        )
    )
    run_available_now(population.keep_map_current(landing.stream, warehouse, links_df))
    files_before = set(live_map.read().inputFiles())
    landing.deliver(make_population_call(3, "2025-03-03 10:11", "2025-03-03 10:10", 20))
    run_available_now(population.keep_map_current(landing.stream, warehouse, links_df))
    assert (
        len(files_before) == 2
        and len(files_before & set(live_map.read().inputFiles())) == 1
    )
    assert values(live_map.read(), "place_id", "live_index") == [
        ("P1", 50.0),
        ("P2", 25.0),
    ]
