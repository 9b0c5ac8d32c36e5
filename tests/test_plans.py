"""Tests comparing every exact plan with its SQL definition on edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans.catalog import all_plans
from footfall.plans.definitions import load_sql_definition, has_sql_definition
from tests.comparison import assert_matches_sql

# Plans whose SQL definition has a different name: plan -> (definition name, columns that SQL cannot reproduce).
EQUIVALENT_QUERIES = {
    "popularity_mart": ("popularity_index", ["loaded_at"]),
    "enriched_mart": ("enriched_index", ["loaded_at"]),
    "congestion_forecast": ("week_forecast_baseline", ["predicted"]),
    "next_hour_forecast": ("next_hour_baseline", ["predicted"]),
    "congestion_level_forecast": ("level_forecast_baseline", ["predicted_level"]),
    "nearby_search_plan": (
        "nearby_search_areas",
        ["method", "url", "body", "field_mask"],
    ),
    "stream_nearby_population": ("nearby_population", []),
}

# Plans covered by other test modules.
QUERIES_WITHOUT_SQL = {
    "warehouse_update",
    "api_fetch",
    "live_api_fetch",
    "crowd_outlook",
    "place_pattern_clusters",
    "population_quantiles_approx",
    "feed_coverage_approx",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables):
    """Yield a future for each selected plan's SQL comparison, keyed by plan name.

    Comparisons run in a thread pool because query planning dominates the runtime on tables this small.
    """

    def compare_with_sql(name: str) -> int:
        sql_name, excluded_cols = EQUIVALENT_QUERIES.get(name, (name, []))
        result_df = all_plans()[name](spark, awkward_tables).drop(*excluded_cols)
        return assert_matches_sql(
            result_df, load_sql_definition(sql_name), awkward_tables
        )

    selected_plans = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {name: executor.submit(compare_with_sql, name) for name in selected_plans}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in all_plans() if name not in QUERIES_WITHOUT_SQL]
)
def test_plan_matches_sql_definition(comparisons, name):
    assert comparisons[name].result() > 0


def test_excluded_plans_have_no_sql_definition():
    assert not any(has_sql_definition(name) for name in QUERIES_WITHOUT_SQL)


@pytest.mark.parametrize(
    "name",
    [
        "collection_run",
        "scheduled_collection",
        "city_collection",
        "warehouse_update",
        "dashboard_publish",
        "raw_retention",
        "population_fact_merge",
        "mart_incremental_refresh",
        "nearby_poi_count",
        "hotspot_zones",
        "crowd_outlook",
        "congestion_level_forecast",
        "place_pattern_clusters",
        "stream_ingest",
    ],
)
def test_plans_that_trigger_actions_handle_empty_tables(spark, empty_tables, name):
    assert all_plans()[name](spark, empty_tables).count() == 0
