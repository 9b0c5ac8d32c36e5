"""Tests for the CLI and shared folder resolution."""

from __future__ import annotations

import argparse
from datetime import date
from types import SimpleNamespace

import pytest

from footfall import __main__ as command_line
from footfall.analytics.dashboard import DashboardFilters
from footfall.plans import options
from footfall.plans.analytics import dashboard_slice
from footfall.plans.defaults import WEEKEND_OUTING_FILTERS
from footfall.plans.definitions import load_sql_definition
from footfall.session import get_shared_folder
from footfall.sources import tables
from tests.comparison import assert_matches_sql
from tests.rows import make_df, make_population_call, values
from tests.stops import stop_at


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    """Return a helper that runs a CLI command in the test SparkSession and reads back its saved result."""
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)

    def run_command(*args: str):
        result_dir = str(tmp_path_factory.mktemp("command") / "result")
        command_line.main([*args, "--result", result_dir])
        return spark.read.parquet(result_dir)

    return run_command


def test_list_prints_plan_names_and_descriptions(capsys):
    command_line.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("popularity_mart") and "main job" in line for line in lines
    )


def test_run_passes_options_and_writes_result(run, sample_tables):
    pairs = run("run", "radius_join", "--tables", sample_tables, "--radius-m", "120")
    assert 100 < pairs.selectExpr("max(distance_m)").first()[0] <= 120


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_list_and_group_options_are_parsed_into_plan_kwargs():
    parser = argparse.ArgumentParser()
    options.add_options(parser, dashboard_slice)
    args = parser.parse_args(
        "--dates 2025-01-01 2025-01-31 --hours 9 17 --name-parts --bands high".split()
    )
    filters = DashboardFilters(
        [date(2025, 1, 1), date(2025, 1, 31)],
        [9, 17],
        None,
        WEEKEND_OUTING_FILTERS.weekdays,
        ["high"],
    )
    assert options.get_plan_kwargs(args, dashboard_slice) == {
        "warehouse": None,
        "filters": filters,
    }


def test_built_warehouse_serves_sql_and_dashboard_queries(
    spark, run, awkward_tables, warehouse
):
    run(
        "run",
        "warehouse_setup",
        "--tables",
        awkward_tables,
        "--output",
        warehouse.folder,
    )
    mart = run(
        "run",
        "popularity_mart",
        "--tables",
        awkward_tables,
        "--output",
        warehouse.folder,
    )
    count_query = """SELECT count(*) AS n FROM v_place_population_500m
        UNION ALL SELECT count(*) FROM fact_place_popularity_hourly"""
    assert (
        values(run("sql", "--warehouse", warehouse.folder, count_query))
        == [(mart.count(),)] * 2
    )

    markers = run(
        "run", "map_layer", "--tables", awkward_tables, "--warehouse", warehouse.folder
    )
    assert (
        assert_matches_sql(markers, load_sql_definition("map_layer"), awkward_tables)
        > 0
    )


def test_recover_restores_interrupted_collection_run_from_archive(
    run, awkward_tables, warehouse
):
    with stop_at(tables.POPULATION_RAW):
        run(
            "run",
            "collection_run",
            "--tables",
            awkward_tables,
            "--output",
            warehouse.folder,
        )
    report = run("recover", "--warehouse", warehouse.folder, "--start", "2025-03-03")
    assert values(report.filter("n_recovered > 0"), "source", "n_before") == [
        ("seoul_population", 0)
    ]
    assert values(report, "n_after") == values(report, "n_archived")


def test_scheduled_stream_ingests_new_files_since_last_run(
    spark, run, awkward_tables, tmp_path
):
    landing = str(tmp_path / "landing")
    path_args = (
        "--tables",
        awkward_tables,
        "--output",
        str(tmp_path / "warehouse"),
        "--landing",
        landing,
    )
    for hour in (1, 2):
        api_call = make_population_call(
            hour, f"2025-03-03 0{hour}:10", f"2025-03-03 0{hour}:05", 7
        )
        make_df(spark, "api_responses", [api_call]).write.mode("append").parquet(
            landing
        )
        assert run("run", "stream_population_hourly", *path_args).count() == hour
