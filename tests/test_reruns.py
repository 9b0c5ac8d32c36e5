"""Tests for recurring jobs whose input grows between runs."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from footfall.plans import collection, mart, streaming
from footfall.plans.definitions import load_sql_definition
from footfall.plans.warehouse import population_fact_merge, public_feed_merge
from footfall.session import get_shared_folder
from footfall.sources import tables
from footfall.sources.schemas import INPUT_SCHEMAS
from footfall.staging.public_feed import merge_csv_lines
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.rows import parse_utc, make_api_call, make_df, make_population_row, values
from tests.stops import stop_at

# Rows available to the first run: everything before a cutoff, or an arbitrary subset so that the rest arrives late.
INITIAL_LOAD_FILTERS = {
    "in order": {
        "api_responses": "collected_at < '2025-03-03'",
        "fact_population_hourly": "loaded_at IS NULL OR loaded_at < '2025-03-01'",
        "population_csv_lines": "file_name < (SELECT median(file_name) FROM population_csv_lines)",
    },
    "late": {
        "api_responses": "hash(response_id) & 1 = 0",
        "fact_population_hourly": "hash(area_id, base_time) & 1 = 0",
        "population_csv_lines": "hash(line_id) & 1 = 0",
    },
}


def write_initial_load(
    tables_dir: str, output_dir: Path, arrival: str, *filtered_tables: str
) -> str:
    connection = connect_duckdb(tables_dir)
    for name in INPUT_SCHEMAS:
        relation = connection.sql(
            f"FROM {name} WHERE {INITIAL_LOAD_FILTERS[arrival][name] if name in filtered_tables else 'true'}"
        )
        relation.write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module", params=INITIAL_LOAD_FILTERS)
def growing_tables(request, tmp_path_factory, awkward_tables) -> list[str]:
    """Return input directories for three runs: a subset of the API calls and CSV lines, then the full input twice."""
    output_dir = tmp_path_factory.mktemp("part")
    initial_dir = write_initial_load(
        awkward_tables,
        output_dir,
        request.param,
        "api_responses",
        "population_csv_lines",
    )
    return [initial_dir, awkward_tables, awkward_tables]


@pytest.mark.parametrize(
    "plan",
    [
        population_fact_merge,
        public_feed_merge,
        mart.raw_to_mart,
        collection.raw_zone_write,
    ],
)
def test_incremental_runs_match_full_load(spark, warehouse, growing_tables, plan):
    for tables_dir in growing_tables:
        result_df = plan(spark, tables_dir, warehouse.folder)
    assert (
        assert_matches_sql(
            result_df, load_sql_definition(plan.__name__), growing_tables[-1]
        )
        > 0
    )


@pytest.mark.parametrize("arrival", INITIAL_LOAD_FILTERS)
def test_incremental_refreshes_match_full_load(
    spark, warehouse, awkward_tables, tmp_path, arrival
):
    initial_dir = write_initial_load(
        awkward_tables, tmp_path, arrival, "fact_population_hourly"
    )
    for tables_dir in (initial_dir, awkward_tables, awkward_tables):
        index_df = mart.mart_incremental_refresh(spark, tables_dir, warehouse.folder)
    expected_sql = load_sql_definition("mart_incremental_refresh")
    if arrival == "late":
        # The first version was missing some earlier loads, so more rows are flagged as changed.
        index_df = index_df.drop("change")
        expected_sql = f"SELECT * EXCLUDE change FROM ({expected_sql})"
    assert assert_matches_sql(index_df, expected_sql, awkward_tables) > 0


def test_warehouse_update_matches_full_load_after_failure(
    spark, warehouse, growing_tables
):
    with stop_at(tables.MERGED_CALLS):
        mart.warehouse_update(spark, growing_tables[0], warehouse.folder)
    for tables_dir in growing_tables[1:]:
        index_df = mart.warehouse_update(spark, tables_dir, warehouse.folder)
    expected_sql = f"""WITH places AS ({load_sql_definition("updated_places")}), facts AS ({load_sql_definition("updated_facts")})
        FROM (WITH dim_place AS (FROM places), fact_population_hourly AS (FROM facts)
              FROM ({load_sql_definition("enriched_index")}))"""
    assert assert_matches_sql(index_df.drop("loaded_at"), expected_sql, tables_dir) > 0
    rejected_df = warehouse.table(tables.REJECTED_RECORDS).read().drop("record")
    assert (
        assert_matches_sql(rejected_df, load_sql_definition("load_rejects"), tables_dir)
        > 0
    )
    raw_ids = values(
        warehouse.table(tables.POPULATION_RAW).read_with_bookkeeping(), "response_id"
    )
    assert len(raw_ids) == len(set(raw_ids)) > 0


def test_refresh_handles_overlapping_windows_and_any_time_zone(
    spark, warehouse, awkward_tables
):
    seoul_tz = timezone(timedelta(hours=9))
    for window_start in (
        parse_utc("2025-02-28"),
        parse_utc("2025-03-01"),
        datetime(2025, 2, 28, 9, tzinfo=seoul_tz),
        parse_utc("2025-02-20"),
    ):
        index_df = mart.mart_incremental_refresh(
            spark, awkward_tables, warehouse.folder, window_start
        )
    assert (
        assert_matches_sql(
            index_df, load_sql_definition("mart_incremental_refresh"), awkward_tables
        )
        > 0
    )


def test_corrected_file_takes_precedence_in_any_order_and_reload_is_noop(
    spark, warehouse
):
    fact_table = warehouse.table(tables.POPULATION)
    areas_df = make_df(spark, "dim_area", [("A1", None, 37.5, 127.0)])
    existing_rows = [
        make_population_row("A1", "2025-03-01", 9, 5, source=feed)
        for feed in ("living_population", "telecom")
    ]
    fact_table.append(make_df(spark, "fact_population_hourly", existing_rows * 2))

    def merge_file(file_name: str, count: str, loaded_at: str) -> None:
        lines = [
            (1, file_name, 2, f"20250301,9,A1,가,{count},*,*"),
            (2, file_name, 3, "too,short"),
        ]
        merge_csv_lines(
            warehouse,
            make_df(spark, "population_csv_lines", lines),
            areas_df,
            parse_utc(loaded_at),
        )

    with stop_at(tables.POPULATION):
        merge_file("0301_v2.csv", "*", "2025-03-04")
    assert fact_table.read().count() == 4
    merge_file("0301.csv", "900", "2025-03-05")
    version = fact_table.version()
    merge_file("0301_v2.csv", "*", "2025-03-06")
    assert (
        fact_table.version() == version
        and warehouse.table(tables.REJECTED_LINES).read().count() == 2
    )
    assert values(
        fact_table.read(date(2025, 3, 1)),
        "source",
        "population_total",
        "base_time",
        "loaded_at",
        "geom.lat",
    ) == [
        (
            "living_population",
            None,
            parse_utc("2025-03-01 00:00"),
            parse_utc("2025-03-04"),
            37.5,
        ),
        *[("telecom", 5, None, None, None)] * 2,
    ]


def test_city_collection_is_idempotent(spark, warehouse, awkward_tables):
    for _ in range(2):
        report_df = collection.city_collection(spark, awkward_tables, warehouse.folder)
    assert (
        assert_matches_sql(
            report_df, load_sql_definition("city_collection"), awkward_tables
        )
        > 0
    )


@pytest.mark.parametrize(
    "plan", [collection.response_routing, mart.raw_to_mart, streaming.stream_ingest]
)
def test_api_keys_matching_custom_pattern_are_redacted_in_failed_calls(
    spark, warehouse, tmp_path, plan
):
    # The service key is a dummy value.
    failed_call = make_api_call(
        1,
        "seoul_population",
        "x",
        "2025-03-03",
        None,
        http_status=500,
        error="at /mk-123abc/json",
    )
    for name, rows in {"api_responses": [failed_call], "dim_area": []}.items():
        make_df(spark, name, rows).coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    plan(spark, str(tmp_path), warehouse.folder, key_pattern=r"mk-\w+")
    assert values(warehouse.table(tables.FAILED_CALLS).read(), "error") == [
        ("at /***/json",)
    ]


@pytest.mark.parametrize(
    "plan", [collection.collection_run, mart.popularity_mart, streaming.stream_ingest]
)
def test_jobs_with_persisted_output_clean_up_scratch_tables(
    spark, warehouse, awkward_tables, plan
):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.glob("footfall/*"))
    assert plan(spark, awkward_tables, warehouse.folder).count() > 0
    assert set(scratch_dir.glob("footfall/*")) == tables_before
