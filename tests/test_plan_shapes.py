"""Tests for the physical plan properties that jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall.operators.proximity import join_within_radius
from footfall.plans import analytics, mart, quality, staging
from footfall.sources.inputs import Inputs
from footfall.sources.schemas import POINT_TYPE
from footfall.staging.population import parse_snapshots


@pytest.fixture
def explain(spark, sample_tables, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's scratch tables and result.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def get_physical_plan(plan) -> str:
        plan(session, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        mart.radius_join,
        mart.transit_enrich,
        mart.nearby_poi_count,
        analytics.factor_effect,
        analytics.trade_area_profile,
        quality.place_area_name_match,
        quality.missing_hours,
        quality.place_call_usage,
        staging.population_union,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(explain, plan):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", explain(plan)
    )


def test_index_scan_prunes_columns_and_pushes_down_filters(explain):
    plan_text = explain(mart.baseline_index)
    expected_schema = f"base_date:date,base_hour:bigint,max_population:bigint,population_total:bigint,geom:{POINT_TYPE}"
    assert set(re.findall(r"ReadSchema: struct<(.*base_hour.*)>", plan_text)) == {
        expected_schema
    }
    assert "LessThanOrEqual(geom.lat,90.0)" in plan_text


@pytest.mark.parametrize(
    "plan", [analytics.dashboard_slice, analytics.map_layer, analytics.place_comparison]
)
def test_dashboard_uses_one_fact_scan_and_one_date_independent_spatial_join(
    explain, plan
):
    plan_text = explain(plan)
    assert len(re.findall(r"ReadSchema: .*population_total", plan_text)) == 1
    assert len(re.findall(r"Join condition: .*SQRT", plan_text)) == 1
    assert not re.search(
        r"Input \[.*(_cell_x.*base_date|base_date.*_cell_x)", plan_text
    )


@pytest.mark.parametrize("sizes", [(200_000, 400), (400, 200_000)])
def test_radius_join_avoids_partition_skew_within_one_city(spark, sizes):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def make_uniform_points(count: int):
        fraction_exprs = [
            f"pmod(xxhash64(id, {count + axis}), 1000000) / 1e6" for axis in (0, 1)
        ]
        return session.range(count).selectExpr(
            f"126.8 + 0.34 * {fraction_exprs[0]} AS lng",
            f"37.4 + 0.27 * {fraction_exprs[1]} AS lat",
        )

    pairs_df = join_within_radius(*map(make_uniform_points, sizes), 5_000).select(
        F.spark_partition_id().alias("task")
    )
    pairs_per_task = [
        row["count"] for row in pairs_df.groupBy("task").count().collect()
    ]
    assert max(pairs_per_task) < 0.03 * sum(pairs_per_task)


def test_top_n_limit_is_applied_before_shuffle(explain):
    assert re.search(
        r"row_number\(\), 10, Partial", explain(analytics.place_comparison)
    )


@pytest.mark.parametrize(
    "plan",
    [
        staging.observation_dedup,
        staging.population_gap_fill,
        quality.population_spikes,
        quality.collection_gaps,
    ],
)
def test_hot_keys_are_partially_aggregated_before_first_shuffle(explain, plan):
    operators = re.findall(
        r"^\(\d+\) (\w*(?:Aggregate|Exchange|Window))", explain(plan), re.MULTILINE
    )
    assert operators[0].endswith("Aggregate") and operators[1] == "Exchange"


def test_population_response_body_and_records_are_each_parsed_once(explain):
    assert (
        explain(
            lambda spark, tables_dir: parse_snapshots(Inputs(spark, tables_dir).calls)
        ).count("from_json(")
        == 2
    )
