"""Tests for resource usage: partition sizes, shuffle volume and output size."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from footfall.collection import raw
from footfall.mart import refresh
from footfall.ml import week_ahead
from footfall.operators.day_rows import with_dictionary_encoding
from footfall.plans import warehouse as warehouse_plans
from footfall.sources import tables
from footfall.sources.archive import ManagedArchive
from footfall.staging.public_feed import merge_csv_lines
from footfall.streaming.landing import run_available_now, read_landing
from footfall.streaming.population import keep_nearby_current
from tests.rows import (
    parse_utc,
    make_df,
    make_population_row,
    point,
    make_population_call,
    values,
)

TEST_POINT = point(127.0, 37.5)


@pytest.fixture
def write_plans(capsys, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        plans[path.split("/")[-2]] = capsys.readouterr().out
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def make_place_days_df(spark, n_places: int, n_days: int) -> DataFrame:
    """Build one row per place and day, starting on a Monday, with each hourly population equal to the place's index."""
    return spark.range(n_places * n_days).selectExpr(
        f"concat('P', id % {n_places}) AS place_id",
        "'name' AS place_name",
        f"date_add(DATE '2025-02-03', int(id div {n_places})) AS base_date",
        "0L AS first_hour",
        f"array_repeat(id % {n_places}, 24) AS population_nearby",
    )


def test_weekday_totals_partition_count_scales_with_places(spark, monkeypatch):
    monkeypatch.setattr(week_ahead, "TASK_DAYS", 140)
    n_places = 40 * spark.sparkContext.defaultParallelism
    totals = week_ahead.weekday_totals(
        make_place_days_df(spark, n_places, 14), date(2025, 2, 12)
    )
    partition_stats = (
        totals.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.collect_set("any_hour_count"))
        .collect()
    )
    assert sum(n_rows for _, n_rows, _ in partition_stats) == 7 * n_places
    assert all(
        n_rows < 7 * 30 and counts == [9 * 24] for _, n_rows, counts in partition_stats
    )


def test_outlook_avoids_join_at_hourly_grain(spark, warehouse, write_plans):
    outlook = week_ahead.outlook(
        warehouse, make_place_days_df(spark, 2, 14), date(2025, 2, 17), n_days=1
    )
    rounded = outlook.select(
        "place_id", F.round("predicted"), F.round("predicted_index")
    )
    assert values(rounded) == [("P0", 0.0, None)] * 24 + [("P1", 1.0, 100.0)] * 24
    assert not re.search(r"Join \[.*base_hour", write_plans["crowd_outlook"])


def test_incremental_refresh_avoids_sort_at_hourly_grain(spark, warehouse, write_plans):
    places = make_df(spark, "dim_place", [{"place_id": "P1", **TEST_POINT}])
    rows = [
        make_population_row(
            "A1",
            "2025-03-01",
            n,
            10 * n,
            geom=TEST_POINT,
            loaded_at=parse_utc(f"2025-03-0{n}"),
        )
        for n in (1, 2)
    ]
    mart = refresh.refresh_incremental_index(
        warehouse,
        places,
        make_df(spark, "fact_population_hourly", rows),
        parse_utc("2025-03-02"),
    )
    assert values(mart, "popularity_index", "change") == [
        (50.0, "rescaled"),
        (100.0, "inserted"),
    ]
    assert not re.search(
        r"Sort \[.*base_hour", write_plans[tables.INCREMENTAL_POPULARITY.name]
    )
    assert all(path.endswith(".zstd.parquet") for path in mart.inputFiles())


def test_recovery_reads_compressed_archive_without_rescanning_on_append(
    spark, warehouse, write_plans
):
    calls = [
        make_population_call(n, "2025-03-03 10:00", "2025-03-03 09:55", n)
        for n in range(500)
    ]
    archive = ManagedArchive(spark)
    archive.append(make_df(spark, "api_responses", calls))
    stored_bytes = sum(
        path.stat().st_size
        for path in Path(archive.folder.path.removeprefix("file:")).rglob("part-*")
    )
    assert 0 < stored_bytes < sum(len(call["body"]) for call in calls) / 2
    assert values(
        raw.recover(warehouse, archive), "n_archived", "n_recovered", "n_after"
    ) == [(500, 500, 500)]
    assert "FileScan json" not in write_plans[tables.POPULATION_RAW.name]


def test_backlog_shuffles_daily_rows_into_partitions_sized_by_hourly_row_count(
    spark, warehouse, write_plans, monkeypatch, tmp_path
):
    monkeypatch.setattr("footfall.streaming.population.TASK_ROWS", 24)
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    landing = str(tmp_path / "landing")
    places = make_df(
        spark,
        "dim_place",
        [{"place_id": f"P{n}", **TEST_POINT} for n in range(8 * n_tasks)],
    )
    rows = [
        make_population_row("A1", "2025-03-01", hour, 7, geom=TEST_POINT)
        for hour in range(3)
    ]
    make_df(spark, "fact_population_hourly", rows).write.parquet(landing)
    run_available_now(
        keep_nearby_current(
            read_landing(spark, landing, "fact_population_hourly"), warehouse, places
        )
    )
    assert (
        values(warehouse.table(tables.LIVE_NEARBY).read(), "population_500m")
        == [(7,)] * 24 * n_tasks
    )
    ((partition_keys, n_partitions),) = re.findall(
        r"rangepartitioning\((.*), (\d+)\)", write_plans[tables.LIVE_NEARBY.name]
    )
    assert "base_hour" not in partition_keys and int(n_partitions) == n_tasks


@pytest.fixture
def one_row_group(spark, monkeypatch, tmp_path) -> str:
    """Write input tables whose fact rows, ten times the per-task sort limit, share one date and one row group."""
    monkeypatch.setattr("footfall.sources.warehouse.TASK_ROWS", 100)
    facts = [
        make_population_row(f"A{n}", "2025-02-10", 9, 1, area_name="광장")
        for n in range(1_000)
    ]
    for name in (
        "fact_population_hourly",
        "dim_place",
        "dim_area",
        "population_csv_lines",
    ):
        df = make_df(spark, name, facts if name == tables.POPULATION.name else [])
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def max_fact_rows_per_file(warehouse) -> int:
    files = Path(warehouse.table(tables.POPULATION).folder.path).rglob("part-*")
    return max(pq.read_metadata(path).num_rows for path in files)


def test_clustered_write_splits_large_row_group(spark, warehouse, one_row_group):
    volumes = warehouse_plans.clustered_write_scan(
        spark, one_row_group, warehouse.folder
    )
    assert (
        values(volumes, "n_rows") == [(1_000,)]
        and max_fact_rows_per_file(warehouse) <= 150
    )


def test_warehouse_setup_splits_large_row_group(spark, warehouse, one_row_group):
    inventory = warehouse_plans.warehouse_setup(spark, one_row_group, warehouse.folder)
    assert (
        max(values(inventory, "n_rows", "n_dates")) == (1_000, 1)
        and max_fact_rows_per_file(warehouse) <= 150
    )


def test_csv_merge_preserves_other_sources_and_bounds_partition_size(
    spark, warehouse, one_row_group
):
    warehouse_plans.public_feed_merge(spark, one_row_group, warehouse.folder)
    line = {
        "file_name": "0210.csv",
        "line_no": 2,
        "line_text": "20250210,9,A1,광장,5,2,3",
    }
    lines = make_df(spark, "population_csv_lines", [line])
    areas = make_df(spark, "dim_area", [])
    merge_csv_lines(warehouse, lines, areas, parse_utc("2025-03-03"))
    merged = values(
        warehouse.table(tables.POPULATION).read(), "source", "population_total"
    )
    assert (
        merged == [(None, 1)] * 1_000 + [("living_population", 5)]
        and max_fact_rows_per_file(warehouse) <= 150
    )


@pytest.mark.parametrize("max_repeated", [2, 1])
def test_deduplicate_calls_shuffles_only_duplicates_within_broadcast_limit(
    spark, monkeypatch, capsys, max_repeated
):
    monkeypatch.setattr(raw, "MAX_BROADCAST_ROWS", max_repeated)
    distinct_rows = [(None, "a"), (None, "b"), (0, "a"), (1, "c"), (1, "d"), (2, "c")]
    calls = raw.deduplicate_calls(
        make_df(
            spark,
            "response_id long, body string",
            [*distinct_rows, (None, "a"), (1, "c")],
        )
    )
    calls.explain()
    assert ("LeftAnti, BuildRight" in capsys.readouterr().out) == (max_repeated == 2)
    assert values(calls) == distinct_rows


def test_dictionary_encoding_deduplicates_labels_per_day_and_round_trips(spark):
    rows = [(1, ["rain", None, "", "rain", "snow"]), (2, [None, None]), (3, None)]

    def check_and_shuffle(encoded_df: DataFrame) -> DataFrame:
        assert values(encoded_df.filter("id = 1"), "weather.labels") == [
            (["rain", None, "", "snow"],)
        ]
        return encoded_df.repartition(2)

    assert (
        values(
            with_dictionary_encoding(
                make_df(spark, "id long, weather array<string>", rows),
                check_and_shuffle,
            )
        )
        == rows
    )
