"""Tests for staging parameters and merge idempotency."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.staging import events, hourly, places, population, public_feed
from tests.rows import (
    parse_utc,
    make_api_call,
    make_df,
    make_population_row,
    point,
    make_population_call,
    values,
)


def test_parses_custom_feed_layout_and_time_zone(spark):
    record = {
        "where": {"code": "A1"},
        "at": "2025-07-01T02:30:00Z",
        "where_else": 1,
        "population_total": "12",
    }
    body = {"data": {"list": [record]}}
    calls_df = make_df(
        spark,
        "api_responses",
        [make_api_call(1, "seoul_population", "x", "2025-07-01", body)],
    )
    layout = population.FeedLayout(
        "data.list", {"area_id": "where.code", "base_time": "at"}, "America/New_York"
    )
    staged_df = population.parse_snapshots(calls_df, layout)
    assert values(staged_df, *hourly.AREA_HOUR_KEYS, "population_total") == [
        ("A1", date(2025, 6, 30), 22, 12)
    ]


def test_fact_merge_rewrites_only_staged_partitions_and_is_idempotent(spark, warehouse):
    feed_fields = {
        "source": "seoul_citydata_ppltn",
        "base_time": parse_utc("2025-03-02 01:05"),
    }
    existing_rows = [
        make_population_row("A1", "2025-03-01", 10, 1, **feed_fields),
        make_population_row("A1", "2025-03-02", 10, 2, **feed_fields),
    ]
    existing_rows += [make_population_row(None, "2025-03-02", 10, 3, **feed_fields)] * 2
    fact_table = warehouse.table(tables.POPULATION)
    fact_table.append(make_df(spark, "fact_population_hourly", existing_rows))
    march_1_files = fact_table.read(end=date(2025, 3, 1)).inputFiles()

    calls = [
        make_population_call(1, "2025-03-02 01:30", "2025-03-02 01:20", 40),
        make_population_call(2, "2025-03-02 01:40", "2025-03-02 01:10", 50),
    ]
    areas_df = make_df(spark, "dim_area", [("A1", None, 37.0, 127.0)])
    staged_df = population.locate(
        population.parse_snapshots(make_df(spark, "api_responses", calls)), areas_df
    )
    for _ in range(2):
        population.merge_into_fact(warehouse, staged_df)
        merged_rows = values(fact_table.read(), "population_total", "geom")
        assert merged_rows == [
            (1, None),
            (3, None),
            (3, None),
            (40, point(127.0, 37.0)),
        ]
    assert fact_table.read(end=date(2025, 3, 1)).inputFiles() == march_1_files


def test_upsert_places_is_idempotent(spark, warehouse, awkward_tables):
    inputs = Inputs(spark, awkward_tables)
    places_table = warehouse.table(tables.PLACES)
    places_table.append(inputs.places)
    places.upsert_places(warehouse, places.stage_places(inputs.calls))
    first_run_rows = values(places_table.read())
    places.upsert_places(warehouse, places.stage_places(inputs.calls))
    assert values(places_table.read()) == first_run_rows

    geoms = dict(values(places_table.read(), "place_id", "geom"))
    assert (geoms["moved"], geoms["zero"], geoms["nan"]) == (
        point(10.002, 20.0),
        point(11.0, 21.0),
        None,
    )
    assert (
        warehouse.table(tables.REJECTED_PLACES).read().count()
        == inputs.places.filter("place_id IS NULL").count()
    )


def test_upsert_events_handles_out_of_order_and_duplicate_batches(
    spark, warehouse, sample_tables
):
    listings_df = Inputs(spark, sample_tables).listings
    for batch_filter in (
        "listing_id & 1 = 1",
        "listing_id & 1 = 0",
        "listing_id & 1 = 1",
    ):
        events.upsert_events(warehouse, listings_df.filter(batch_filter))
    assert values(warehouse.table(tables.EVENTS).read()) == values(
        events.get_latest_events(listings_df)
    )


@pytest.mark.parametrize(
    ("written_as", "read_as"), [("utf-8-sig", None), ("cp949", "MS949")]
)
def test_loads_csv_files_from_directory(
    spark, warehouse, tmp_path, written_as, read_as
):
    csv_dir = tmp_path / "delivery"
    csv_dir.mkdir()
    header = ",".join(public_feed.CSV_FIELDS)
    content = f'{header}\r\n20250301,7,A1,"가, 나",12,*,\r\n\r\nshort,line\r\n'
    (csv_dir / "a b.csv").write_text(content, encoding=written_as)
    public_feed.load_csv_lines(
        warehouse, public_feed.read_csv_lines(spark, str(csv_dir), read_as)
    )
    expected_row = ("a b.csv", date(2025, 3, 1), 7, "A1", "가, 나", 12, None, None)
    assert values(warehouse.table(tables.PUBLIC_POPULATION).read()) == [expected_row]
    assert values(warehouse.table(tables.REJECTED_LINES).read()) == [
        ("a b.csv", "short,line", "bad_shape")
    ]


def test_coalesce_feeds_respects_priority(spark):
    realtime_df = make_df(
        spark,
        tables.STAGED_POPULATION.columns,
        [make_population_row("A1", "2025-03-01", 7, 1)],
    )
    public_df = make_df(
        spark,
        tables.PUBLIC_POPULATION.columns,
        [make_population_row("A1", "2025-03-01", 7, 2)],
    )
    facts_df = make_df(
        spark,
        "fact_population_hourly",
        [make_population_row("A1", "2025-03-01", 7, 3, source="telecom")],
    )
    coalesced_df = hourly.coalesce_feeds(
        realtime_df, public_df, facts_df, priority=["commercial", "realtime"]
    )
    assert values(coalesced_df, "feed", "population", "n_feeds") == [
        ("commercial", 3, 2)
    ]
    with pytest.raises(ValueError, match="priority"):
        hourly.coalesce_feeds(realtime_df, public_df, facts_df, priority=["gossip"])


def test_interpolates_only_short_gaps_including_across_midnight(spark):
    observations = [("2025-03-01", 22, 10), ("2025-03-02", 1, 20), ("2025-03-02", 5, 0)]
    series_df = hourly.build_area_series(
        make_df(
            spark,
            "fact_population_hourly",
            [make_population_row("A1", *row) for row in observations],
        )
    )
    filled_rows = [
        row[2:]
        for row in values(hourly.interpolate_short_gaps(series_df, max_gap_hours=2))
    ]
    assert filled_rows == [
        (22, 10, False),
        (23, 13, True),
        (0, 16, True),
        (1, 20, False),
        (5, 0, False),
    ]
