"""Tests for popularity index values and for mart job idempotency and failure recovery."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from footfall.mart import clean, flow, popularity, refresh
from footfall.mart.enrichment import ContextFeeds
from footfall.sources import tables
from footfall.sources.archive import Archive
from tests.rows import (
    parse_utc,
    make_api_call,
    make_df,
    make_population_row,
    point,
    make_population_call,
    values,
)
from tests.stops import stop_at

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

# All points are on longitude 127, where 0.001 degrees of latitude is 111.2 m.
PLACES = [
    {"place_id": "shares an area", "lng": 127.0, "lat": 37.508},
    {"place_id": "between areas", "lng": 127.0, "lat": 37.5},
    {"place_id": "unlocated"},
    {"place_id": "zero peak", "lng": 127.0, "lat": 37.6},
    {"place_id": "remote", "lng": 127.0, "lat": 37.7},
    {"place_id": "geom wins", "lng": 127.0, "lat": 37.7, "geom": point(127.0, 37.499)},
]
POPULATION = [
    make_population_row(
        "A1", "2024-01-01", 10, 100, max_population=150, geom=point(127.0, 37.5)
    ),
    make_population_row(
        "A1", "2024-01-01", 11, 0, max_population=500, geom=point(127.0, 37.5)
    ),
    make_population_row(
        "A1", "2024-01-02", 10, 200, max_population=250, geom=point(127.0, 37.5)
    ),
    make_population_row(
        "A2", "2024-01-01", 10, None, max_population=300, geom=point(127.0, 37.5044)
    ),
    make_population_row(
        "A2", "2024-01-01", 11, 100, max_population=120, geom=point(127.0, 37.5044)
    ),
    make_population_row(
        "A3", "2024-01-01", 10, 900, max_population=950, geom=point(127.0, 37.4954)
    ),
    make_population_row(
        "A4", "2024-01-01", 10, None, min_population=5, geom=point(127.0, 37.6)
    ),
    make_population_row("A5", "2024-01-01", 10, 7000, max_population=7500),
]
EXPECTED_INDEX = [
    ("between areas", MONDAY, 10, 400, 100.0, 300.0),
    ("between areas", MONDAY, 11, 100, 25.0, 100.0),
    ("between areas", TUESDAY, 10, 200, 50.0, 300.0),
    ("geom wins", MONDAY, 10, 1000, 100.0, 600.0),
    ("geom wins", MONDAY, 11, 0, 0.0, 0.0),
    ("geom wins", TUESDAY, 10, 200, 20.0, 600.0),
    ("shares an area", MONDAY, 10, 300, 100.0, 300.0),
    ("shares an area", MONDAY, 11, 100, 1 / 3 * 100, 100.0),
    ("zero peak", MONDAY, 10, 0, None, 0.0),
]
SCORE_COLUMNS = (
    "place_id",
    "base_date",
    "base_hour",
    "population_nearby",
    "popularity_index",
    "baseline_avg",
)


@pytest.fixture
def places(spark):
    return make_df(spark, "dim_place", PLACES)


@pytest.fixture
def population(spark):
    return make_df(spark, "fact_population_hourly", POPULATION)


def test_build_mart_matches_hand_computed_index(spark, warehouse, places, population):
    warehouse.table(tables.PLACES).append(places)
    warehouse.table(tables.POPULATION).append(population)
    stale_df = make_df(
        spark, tables.POPULARITY.columns, [{"base_date": date(2020, 1, 1)}]
    )
    warehouse.table(tables.POPULARITY).append(stale_df)

    first_run_df = popularity.build_mart(warehouse, loaded_at=parse_utc("2025-01-01"))
    assert values(first_run_df, *SCORE_COLUMNS) == EXPECTED_INDEX
    assert values(warehouse.read("dim_place").filter("geom IS NULL"), "place_id") == [
        ("unlocated",)
    ]
    assert (
        spark.sql("SELECT sum(population_500m) FROM v_place_population_500m").first()[0]
        == 2300
    )

    rerun_df = popularity.build_mart(warehouse, loaded_at=parse_utc("2025-01-02"))
    assert values(rerun_df.drop("loaded_at")) == values(first_run_df.drop("loaded_at"))
    assert set(values(rerun_df, "loaded_at")) == {(parse_utc("2025-01-02"),)}


def test_refresh_rescales_history_recovers_from_failure_and_is_idempotent(
    spark, warehouse, places, population
):
    refresh.refresh_mart(warehouse, places, population, "history")
    peak_row = make_population_row("A9", "2024-01-02", 9, 600, geom=point(127.0, 37.51))
    new_peak_df = make_df(spark, "fact_population_hourly", [peak_row])
    with stop_at(tables.INCREMENTAL_POPULARITY):
        refresh.refresh_mart(warehouse, places, new_peak_df, "new")
    assert (
        values(warehouse.table(tables.INCREMENTAL_POPULARITY).read(), *SCORE_COLUMNS)
        == EXPECTED_INDEX
    )

    refresh.refresh_mart(warehouse, places, new_peak_df, "new")
    mart_df = refresh.refresh_mart(warehouse, places, new_peak_df, "new")
    changed_rows = values(
        mart_df.filter("change != 'same'"),
        "population_nearby",
        "popularity_index",
        "change",
    )
    assert changed_rows == [
        (100, 1 / 6 * 100, "rescaled"),
        (300, 50.0, "rescaled"),
        (600, 100.0, "inserted"),
    ]


def test_clean_mart_deduplicates_and_reports_unusable_rows(
    spark, warehouse, places, population
):
    centres = {row["area_id"]: row["geom"] for row in POPULATION if "geom" in row}
    areas_df = make_df(
        spark,
        "dim_area",
        [{"area_id": area_id, **centre} for area_id, centre in centres.items()],
    )
    mart_df = clean.build_clean_mart(
        warehouse, places.union(places), population.union(population), areas_df
    )
    assert values(mart_df, *SCORE_COLUMNS) == EXPECTED_INDEX[:-1]
    assert set(values(warehouse.read("unusable_places"), "place_id", "reason")) == {
        ("unlocated", "no_valid_point")
    }
    unusable_rows = set(
        values(warehouse.read("unusable_population"), "area_id", "reason")
    )
    assert unusable_rows == {("A4", "no_count"), ("A5", "no_area_centre")}


def test_flow_resumes_between_layers_without_duplicates(spark, warehouse):
    place_result = {
        "id": "P1",
        "displayName": {"text": "가 카페"},
        "location": {"latitude": 37.5, "longitude": 127.0},
    }
    recorded_calls = [
        make_api_call(
            1, "google_places", "q", "2024-01-01", {"places": [place_result]}
        ),
        make_population_call(2, "2024-01-01 01:11", "2024-01-01 01:10", 70),
        make_population_call(3, "2024-01-01 01:21", "2024-01-01 01:20", 50),
        make_population_call(
            4, "2024-01-01 01:21", "2024-01-01 01:20", 50, area_id=None
        ),
        make_api_call(5, "seoul_population", "x", "2024-01-01", None, http_status=503),
    ]
    calls_df = make_df(spark, "api_responses", recorded_calls * 2)
    areas_df = make_df(spark, "dim_area", [("A1", None, 37.5, 127.0)])
    with stop_at(tables.STAGED_POPULATION):
        flow.run_flow(warehouse, calls_df, areas_df)
    assert values(flow.run_flow(warehouse, calls_df, areas_df), *SCORE_COLUMNS) == [
        ("P1", MONDAY, 10, 50, 100.0, 50.0)
    ]

    table_specs = (
        tables.PLACES_RAW,
        tables.POPULATION_RAW,
        tables.FAILED_CALLS,
        tables.REJECTED_RECORDS,
        tables.POPULATION,
    )
    assert [warehouse.table(spec).read().count() for spec in table_specs] == [
        1,
        3,
        1,
        1,
        1,
    ]


def test_update_merges_archived_dates_preserves_other_feeds_and_is_idempotent(
    spark, warehouse, population
):
    warehouse.table(tables.POPULATION).append(population)
    place_result = {"id": "P1", "location": {"latitude": 37.508, "longitude": 127.0}}
    archived_calls = [
        make_population_call(
            2, "2024-01-02 01:11", "2024-01-02 01:10", 700, area_id="A2"
        ),
        make_population_call(
            3, "2024-01-02 01:21", "2024-01-02 01:20", 400, area_id="A2"
        ),
        make_population_call(
            4, "2024-01-03 01:21", "2024-01-03 01:20", 999, area_id="A2"
        ),
        make_population_call(
            5, "2024-01-02 01:21", "2024-01-02 01:20", 400, area_id=None
        ),
    ]
    Archive.of(warehouse).append(make_df(spark, "api_responses", archived_calls))
    partition_dir = Path(
        warehouse.folder, "archive/source=google_places/date=2024-01-02/hour=00"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "q-20240102T000000Z.json").write_text(
        json.dumps({"places": [place_result]}, indent=2)
    )
    areas_df = make_df(spark, "dim_area", [("A2", None, 37.5044, 127.0)])
    reading = {
        "reading_id": 1,
        "zone_id": 1,
        "geom": point(127.0, 37.5),
        "observed_at": parse_utc("2024-01-02 01:00"),
    }
    weather_df = make_df(spark, "weather_readings", [{**reading, "weather": "rain"}])
    context = ContextFeeds(
        make_df(spark, "holiday_calendar", [(MONDAY, "새해")]),
        weather_df,
        make_df(spark, "event_listings", []),
    )
    for _ in range(2):
        mart_df = flow.update_from_archive(warehouse, areas_df, context, end=TUESDAY)
        assert values(mart_df, "is_holiday", "weather") == [
            (False, "rain"),
            (True, None),
            (True, None),
        ]
        assert values(
            warehouse.table(tables.REJECTED_RECORDS).read(), "response_id"
        ) == [(5,)]
        assert values(mart_df, *SCORE_COLUMNS) == [
            ("P1", MONDAY, 10, 300, 75.0, 350.0),
            ("P1", MONDAY, 11, 100, 25.0, 100.0),
            ("P1", TUESDAY, 10, 400, 100.0, 350.0),
        ]
