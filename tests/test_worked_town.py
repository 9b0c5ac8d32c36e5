"""Tests for enrichment, analytics and data quality jobs on a synthetic town with hand-computed results.

A cafe is 111 m from area A1 and a bar is 111 m from A2; the areas are 1.4 km apart. The table shows
each place's nearby population on three Mondays, with the popularity index in parentheses (relative
to peaks of 1,000 and 2,000 respectively)::

            3 February                                  10 February   17 February
    hour    9          10            11         13          10            10
    cafe    100 (10)   200 (20)      400 (40)               300 (30)      1,000 (100)
    bar                2,000 (100)              500 (25)
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from footfall.plans.catalog import all_plans
from tests.rows import (
    parse_utc,
    make_api_call,
    make_df,
    make_population_row,
    point,
    values,
)

FIRST = date(2025, 2, 3)
SECOND = date(2025, 2, 10)
THIRD = date(2025, 2, 17)
AREA_CENTRES = {"A1": point(127.0, 37.5), "A2": point(127.01, 37.51)}


def local_to_utc(day_and_time: str) -> datetime:
    return parse_utc(f"2025-02-{day_and_time}") - timedelta(hours=9)


def make_feed_row(area_id: str, day: date, hour: int, total: int, **overrides) -> dict:
    defaults = {"source": "seoul_citydata_ppltn", "geom": AREA_CENTRES[area_id]}
    return make_population_row(
        area_id, day.isoformat(), hour, total, **defaults | overrides
    )


def make_place(
    name: str, lng: float, lat: float, rating: float, opens: tuple, closes: tuple
) -> dict:
    period = {
        key: dict(zip(("day", "hour", "minute"), time))
        for key, time in (("open", opens), ("close", closes))
    }
    attributes = {
        "types": [name],
        "rating": rating,
        "regular_opening_hours": json.dumps({"periods": [period]}),
    }
    return {
        "place_id": name,
        "display_name": name,
        "lng": lng,
        "lat": lat,
        **attributes,
    }


def make_district_ring(west: float, east: float) -> list[dict]:
    return [point(west, 37.0), point(east, 37.0), point(east, 38.0), point(west, 38.0)]


CITY_PAYLOAD = {
    "area_id": "A1",
    "weather": [],
    "traffic": [{"road": "가로", "speed_kmh": "12.5"}, {"speed_kmh": "slow"}],
}
TOWN_TABLES = {
    "dim_area": [
        {"area_id": area_id, **centre} for area_id, centre in AREA_CENTRES.items()
    ],
    "dim_place": [
        make_place("cafe", 127.0, 37.501, 4.6, opens=(1, 9, 30), closes=(1, 12, 0)),
        make_place("bar", 127.01, 37.511, 3.0, opens=(6, 22, 0), closes=(1, 10, 30)),
    ],
    "fact_population_hourly": [
        make_feed_row("A1", FIRST, 9, 100, male_count=30, female_count=70),
        make_feed_row("A1", FIRST, 10, 200, male_count=195, female_count=5),
        make_feed_row("A1", FIRST, 11, 400, male_count=400),
        make_feed_row("A1", SECOND, 10, 300),
        make_feed_row("A1", THIRD, 10, 1_000),
        make_feed_row("A2", FIRST, 10, 2_000),
        make_feed_row("A2", FIRST, 13, 500),
        make_feed_row("A1", FIRST, 9, 50, source="telecom", geom=None),
        make_feed_row("A1", FIRST, 10, 100, source="telecom", geom=None),
    ],
    "holiday_calendar": [(SECOND, "쉬는 날")],
    "weather_readings": [
        (1, 1, point(127.0, 37.48), local_to_utc("03 07:00"), "clear", 1.0),
        (2, 1, None, local_to_utc("03 07:00"), "rain", 2.0),
        (3, 1, None, local_to_utc("03 11:00:01"), "snow", 3.0),
        (4, 2, point(127.01, 37.53), local_to_utc("03 10:00"), None, 4.0),
        (5, 2, None, local_to_utc("03 13:00"), "cloudy", 5.0),
    ],
    "event_listings": [
        (
            1,
            1,
            "draft",
            AREA_CENTRES["A1"],
            local_to_utc("03 10:00"),
            local_to_utc("03 11:00"),
            local_to_utc("01"),
        ),
        (
            2,
            1,
            "fair",
            AREA_CENTRES["A1"],
            local_to_utc("17 10:30"),
            local_to_utc("17 11:00"),
            local_to_utc("02"),
        ),
        (
            3,
            2,
            None,
            AREA_CENTRES["A1"],
            local_to_utc("17 09:00"),
            local_to_utc("17 10:01"),
            local_to_utc("01"),
        ),
        (
            4,
            3,
            "early",
            AREA_CENTRES["A1"],
            local_to_utc("03 08:00"),
            local_to_utc("03 09:00"),
            local_to_utc("01"),
        ),
    ],
    "station_ridership": [
        *[(1, "가", "1", point(127.0, 37.502), FIRST, 10, 60, 50)] * 2,
        (1, "가", "2", point(127.0, 37.503), FIRST, 10, None, 30),
        (2, "나", "1", point(127.0, 37.499), FIRST, 10, 400, 0),
        (3, "다", "1", point(127.0, 37.506), FIRST, 10, 9_000, 0),
    ],
    "card_spend": [
        ("A1", FIRST, hour, "food", amount)
        for hour, amount in [(9, 10), (10, 15), (10, 15), (10, -10), (11, 40), (20, 99)]
    ],
    "district_shapes": [
        (1, "west", "admin", make_district_ring(126.0, 127.0)),
        (2, "east", "admin", make_district_ring(127.0, 128.0)),
    ],
    "api_responses": [
        *[
            make_api_call(day, "google_places", "q", f"2025-01-{day:02} 09:00", {})
            for day in range(1, 30)
        ],
        *[make_api_call(40, "seoul_population", "x", "2025-02-03 10:00", {})] * 2,
        make_api_call(41, "seoul_population", "x", "2025-02-03 10:15", {}),
        make_api_call(42, "seoul_population", "x", "2025-02-03 10:20", "<html>"),
        make_api_call(
            43, "seoul_population", "x", "2025-02-03 10:25", None, http_status=503
        ),
        make_api_call(44, "seoul_population", "x", "2025-02-03 10:31", {}),
        *[make_api_call(50, "city_data", "x", "2025-02-03 10:00", CITY_PAYLOAD)] * 2,
    ],
}

# The cafe's first hour has five factor levels: weekday, rain, no event, no ridership data and high rating.
# The multiplier is the product of each level's mean index divided by the mean of all seven rows (325 / 7).
FIRST_HOUR_MULTIPLIER = (295 / 6) * 15 * (225 / 6) * (305 / 6) * 40 / (325 / 7) ** 5


class QueryCase(NamedTuple):
    where: str
    columns: str
    rows: list[tuple]
    options: dict = {}


QUERY_CASES = {
    "weather_enrich": QueryCase(
        "base_date = '2025-02-03'",
        "place_id base_hour zone_id weather temperature_c",
        [
            ("bar", 10, 2, None, None),
            ("bar", 13, 2, "cloudy", 5.0),
            ("cafe", 9, 1, "rain", 2.0),
            ("cafe", 10, 1, "rain", 2.0),
            ("cafe", 11, 1, None, None),
        ],
    ),
    "event_enrich": QueryCase(
        "n_events != 0",
        "place_id base_date n_events event_name",
        [("cafe", THIRD, 2, "fair")],
    ),
    "transit_enrich": QueryCase(
        "riders IS NOT NULL",
        "place_id base_hour riders n_stations",
        [("cafe", 10, 540, 2)],
    ),
    "calendar_enrich": QueryCase(
        "day_type != 'weekday'",
        "base_date day_type is_holiday",
        [(SECOND, "holiday", True)],
    ),
    "adjustment_factors": QueryCase(
        "factor IN ('transit', 'rating') AND level != 'unknown'",
        "factor level n_rows mean_index multiplier",
        [
            ("rating", "high", 5, 40.0, 40 * 7 / 325),
            ("rating", "low", 2, 62.5, 62.5 * 7 / 325),
            ("transit", "high", 1, 20.0, 20 * 7 / 325),
        ],
    ),
    "adjusted_index": QueryCase(
        "base_hour = 9",
        "multiplier adjusted_index",
        [(FIRST_HOUR_MULTIPLIER, 10 / FIRST_HOUR_MULTIPLIER)],
    ),
    "event_uplift": QueryCase(
        "true",
        "*",
        [
            (1, 1, 1_000, 250.0, 4.0),
            (2, 1, 1_000, 250.0, 4.0),
            (3, 0, None, None, None),
        ],
    ),
    "factor_effect": QueryCase(
        "level IN ('holiday', 'yes', 'rain')",
        "level n_rows mean_population baseline_ratio",
        [("holiday", 1, 300.0, 0.6), ("rain", 2, 150.0, 0.5), ("yes", 1, 1_000.0, 2.0)],
    ),
    "opening_hours_crowding": QueryCase(
        "true", "*", [("bar", 1, 1, 100.0, 25.0), ("cafe", 4, 1, 47.5, 10.0)]
    ),
    "best_visit_hours": QueryCase(
        "place_id = 'cafe'", "*", [("cafe", "Monday", 2, 11, 40.0, 10, 50.0)]
    ),
    "crowding_episodes": QueryCase(
        "base_date = '2025-02-03'",
        "place_id base_hour n_hours highest_index mean_population",
        [
            ("bar", 10, 1, 100.0, 2_000.0),
            ("bar", 13, 1, 25.0, 500.0),
            ("cafe", 10, 2, 40.0, 300.0),
        ],
        {"min_index": 20},
    ),
    "hourly_baseline": QueryCase(
        "base_hour = 10", "*", [("bar", 10, 1, 2_000.0), ("cafe", 10, 3, 500.0)]
    ),
    "place_peak": QueryCase(
        "true", "*", [("bar", 2_000, FIRST, 10), ("cafe", 1_000, THIRD, 10)]
    ),
    "popular_times": QueryCase(
        "place_id = 'cafe' AND n_rows > 1",
        "grain n_rows mean_index",
        [("hour", 3, 50.0), ("weekday", 5, 40.0), ("weekday_hour", 3, 50.0)],
    ),
    "place_comparison": QueryCase(
        "base_hour = 10",
        "place_type ranking place_id",
        [(None, 1, "bar"), (None, 2, "cafe"), ("bar", 1, "bar"), ("cafe", 1, "cafe")],
    ),
    "map_layer": QueryCase(
        "true",
        "place_id base_date popularity_index rating",
        [("bar", FIRST, 25.0, 3.0), ("cafe", SECOND, 30.0, 4.6)],
        {"day": THIRD, "hour": 9},
    ),
    "demographic_mix": QueryCase(
        "base_hour != 10",
        "band people share",
        [("female_count", 70, 0.7), ("male_count", 30, 0.3)],
    ),
    "dashboard_publish": QueryCase(
        "dataset = 'demographic_mix'",
        "base_hour people ratio suppressed",
        [
            (9, 30, 0.3, False),
            (9, 70, 0.7, False),
            (10, None, None, True),
            (10, 195, None, False),
        ],
    ),
    "sales_correlation": QueryCase("true", "*", [("A1", "food", 3, 70, 1.0)]),
    "hotspot_zones": QueryCase(
        "true",
        "*",
        [
            (12_700, 3_750, 400.0, 12_700, 3_750, 2, 1_650.0),
            (12_701, 3_751, 1_250.0, 12_700, 3_750, 2, 1_650.0),
        ],
        {"min_population": 400},
    ),
    "district_population": QueryCase(
        "district_id = 1 OR n_areas > 1", "*", [(2, FIRST, 10, "admin", 2_200, 2)]
    ),
    "population_gap_fill": QueryCase(
        "filled", "area_id base_hour population", [("A2", 11, 1_500), ("A2", 12, 1_000)]
    ),
    "feed_agreement": QueryCase("true", "*", [("A1", "telecom", 2, 0.5, 75.0, 1.0)]),
    "population_spikes": QueryCase(
        "true",
        "area_id population previous_population flag",
        [("A1", 1_000, 300, "surge"), ("A2", 500, 2_000, "drop")],
    ),
    "congestion_anomalies": QueryCase(
        "is_anomaly",
        "base_date median_population mad z_score",
        [(THIRD, 300.0, 100.0, 4.7215)],
    ),
    "seasonal_forecast_backtest": QueryCase(
        "true",
        "*",
        [("A1", SECOND, 1, 300, 100.0, 1 / 3), ("A1", THIRD, 1, 1_000, 750.0, 0.75)],
    ),
    # With a one-week cache TTL, only five of the 29 daily calls are cache misses.
    "place_call_usage": QueryCase(
        "n_avoidable = 0",
        "utc_date",
        [(date(2025, 1, day),) for day in (1, 8, 15, 22, 29)],
    ),
    "api_failure_rate": QueryCase(
        "source = 'seoul_population'",
        "n_calls n_ok n_5xx n_bad_body failure_rate",
        [(5, 3, 1, 1, 0.4)],
    ),
    "collection_gaps": QueryCase(
        "true", "gap_start gap_seconds", [(parse_utc("2025-02-03 10:15"), 960.0)]
    ),
    "city_context": QueryCase(
        "true",
        "section position label measure",
        [("traffic", 0, "가로", 12.5), ("traffic", 1, None, None)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and yield their futures, keyed by job name."""
    input_dir = tmp_path_factory.mktemp("town")
    for name, rows in TOWN_TABLES.items():
        pq.write_table(
            make_df(spark, name, rows).toArrow(), input_dir / f"{name}.parquet"
        )

    def run_case(name: str) -> list[tuple]:
        case = QUERY_CASES[name]
        return values(
            all_plans()[name](spark, str(input_dir), **case.options).filter(case.where),
            *case.columns.split(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {name: executor.submit(run_case, name) for name in selected_names}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_CASES)
def test_job_returns_expected_rows(results, name):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in QUERY_CASES[name].rows
    ]
    assert results[name].result() == expected
