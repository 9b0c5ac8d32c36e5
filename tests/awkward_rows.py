"""Edge cases for every input table: boundary values, ties, nulls, duplicates, polar coordinates and malformed text.

All names, service keys and corrupted payloads here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.schemas import AGE_COUNTS, SEX_COUNTS
from tests.rows import parse_utc, make_api_call, point

NAN = float("nan")
FIRST_ID = 9_000_000

# Area centres include two on a district boundary and one each at a grid corner, the antimeridian and the pole.
AREA_CENTRES = {
    "X0": (10.0, 20.0),
    "X1": (10.003, 20.001),
    "X2": (10.01, 20.01),
    "X3": (179.9995, -5.0),
    "X4": (0.0, 89.9995),
    "X5": (-0.005, -0.01),
    "XZERO": (11.0, 21.0),
    "XNEG": (12.0, 22.0),
}
DAYS = [date(2025, 2, day) for day in (7, 8, 11, 14, 21, 23, 24, 28)]


def _maybe_replace(rng: random.Random, value, *alternatives):
    """Return ``value`` with 88% probability, otherwise a random choice of null or one of ``alternatives``."""
    return value if rng.random() > 0.12 else rng.choice([None, *alternatives])


def _make_manifests() -> list[dict]:
    dirty_targets = (["q", None, "q", " Q/x"], ["가·나 +*~%", None, "never called"])
    target_lists = [(None, None), ([], [None]), dirty_targets, (["old"], ["poll"])]
    return [
        {
            "manifest_id": FIRST_ID + n,
            "google_place_queries": queries,
            "seoul_realtime_areas": areas,
        }
        for n, (queries, areas) in enumerate(target_lists)
    ]


def _make_calls() -> list[dict]:
    ids = count(FIRST_ID)
    rows = []

    def add(
        source: str, name: str, time: str, body, manifest: int = 3, **overrides
    ) -> None:
        call_id = next(ids)
        overrides = {
            "run_id": call_id // 7,
            "manifest_id": FIRST_ID + manifest,
            "ordinal": call_id & 3,
            **overrides,
        }
        rows.append(make_api_call(call_id, source, name, time, body, **overrides))

    bad_bodies = [
        "",
        "null",
        "[]",
        '[{"rows":[]}]',
        '{"rows":[',
        "{} trailing",
        "{}{}",
        "{'rows':[]}",
        "<html>",
        None,
    ]
    for body in (
        *bad_bodies,
        " {}\n",
        '{"a":1,"a":2}',
        '{"rows":null}',
        '{"rows":"none"}',
    ):
        add("seoul_population", "가·나 +*~%", "2025-03-03 11:00:00", body, manifest=2)
    unredacted_error = "FAKEKEYa1, FAKEKEY fakekey"
    for status in (None, 399, 400, 499, 500):
        add(
            "city_data",
            "_hidden",
            "2025-03-03 11:09:59.999999",
            {},
            http_status=status,
            error=unredacted_error,
        )

    for time in (
        "10:00:00",
        "10:15:00",
        "10:30:00.000001",
        "10:30:00.000001",
        "11:30:00",
        "12:00:00.000001",
    ):
        add("seoul_population", "poll", f"2025-03-03 {time}", {"rows": []})
    for time in (
        "2024-03-03 11:59:59",
        "2024-03-03 12:00:00",
        "2024-03-03 12:00:00.000001",
        "2025-02-24 12:00:00",
    ):
        add("google_places", "old", time, {"places": []})

    times = [
        "2025-03-02T14:59:59Z",
        "2025-03-03T00:00+09:00",
        "2025-03-02T10:10:00.5-05:00",
        "2025-03-02T15:10:00.5Z",
    ]
    bad_times = [
        "2025-02-30T10:00:00Z",
        "2025-03-02T10:00:00",
        "2025-03-02 10:00:00Z",
        "2025-03-02T25:00:00Z",
        5,
        None,
    ]
    counts = [
        0,
        "007",
        12,
        -1,
        1.5,
        "1,500",
        "",
        " 5",
        "5\n",
        "５",
        True,
        [1],
        2**63 - 1,
        2**63,
        None,
    ]
    records = [
        {"area_id": "X0", "base_time": time, "population_total": 7}
        for time in times + bad_times
    ]
    unlisted_record = {
        "area_id": "unlisted",
        "base_time": times[0],
        "congestion_level": " BUSY ",
    }
    records += [{**unlisted_record, "age_10": n} for n in counts]
    records += [
        7,
        None,
        "text",
        {},
        {"area_id": "XBAD", "base_time": times[0], "area_name": " \t가 "},
    ]
    for time in (
        "2025-03-02 15:30:00",
        "2025-03-02 15:30:00.000001",
        "2025-03-02 15:30:00",
    ):
        add("seoul_population", " 가/나", time, json.dumps({"rows": records}, indent=2))
    record_without_counts = {"area_id": "X0", "base_time": "2025-03-02T15:55:00Z"}
    add(
        "seoul_population",
        "x",
        "2025-03-02 16:00:00",
        {"rows": [record_without_counts]},
    )

    location = {"latitude": 20, "longitude": 10}
    hit = {
        "id": "tie",
        "displayName": {"text": " 나"},
        "location": location,
        "types": ["b", "a"],
    }
    tied_hit = {
        **hit,
        "displayName": {"text": "가"},
        "location": {"latitude": 95.0, "longitude": 10},
        "types": ["b"],
    }
    add(
        "google_places",
        "q",
        "2025-03-01 00:00:00",
        {"places": [{"rating": 4}, None, tied_hit, hit]},
        manifest=2,
    )
    add(
        "google_places",
        " Q/x",
        "2025-03-02 23:59:59.999999",
        {"places": [{"id": "new", "types": []}]},
        manifest=2,
    )
    add(
        "place_details",
        "tie",
        "2025-03-04 00:00:00",
        {"id": "tie", "rating": 2.5, "regularOpeningHours": {}},
    )

    weather = [
        {"condition": " rain", "observed_at": "soon", "temperature_c": "-3.5"},
        None,
        {"temperature_c": "-"},
    ]
    add(
        "city_data",
        "x",
        "2025-03-02 10:00:00",
        {"weather": weather, "events": [{"name": "n"}], "traffic": []},
    )
    return rows + rows[::3]


def _make_places() -> list[dict]:
    def place(place_id, name, lng, lat, **overrides) -> dict:
        return {
            "place_id": place_id,
            "display_name": name,
            "lng": lng,
            "lat": lat,
            **overrides,
        }

    def hours(*periods) -> dict:
        return {"regular_opening_hours": json.dumps({"periods": list(periods)})}

    tied_update = {"updated_at": parse_utc("2025-03-01 00:00:00")}
    weekend_period = {
        "open": {"day": 5, "hour": 22, "minute": 30},
        "close": {"day": 1, "hour": 1},
    }
    rows = [
        place(
            "tie",
            "다 카페",
            10.0,
            20.0,
            rating=NAN,
            types=["b", "a", "c"],
            **tied_update,
            **hours(weekend_period),
        ),
        place(
            "tie",
            None,
            10.004,
            20.0,
            rating=4.5,
            types=[None, "a", "a"],
            **tied_update,
            **hours({"close": {"day": 1}}),
        ),
        place(
            "moved",
            "Ana-Bo 식당",
            50.0,
            50.0,
            geom=point(10.002, 20.0),
            user_rating_count=100,
            **hours({"open": {}}),
        ),
        place(
            "half",
            "bo ana ana",
            10.0,
            20.0,
            geom=point(None, 20.0),
            updated_at=parse_utc("2025-02-24 12:00:00"),
        ),
        place(
            "west",
            "a b c d e f g h",
            -179.9995,
            -5.0,
            **hours({"open": {"day": 2}, "close": {"day": 2}}),
        ),
        place(
            "pole",
            "a b c",
            180.0,
            89.9995,
            **hours({"open": {"minute": 10}, "close": {"minute": 50}}),
        ),
        place(
            "zero",
            "광장",
            11.0,
            21.0,
            regular_opening_hours='{"periods":[{"open":{}}',
            types=[],
        ),
        place(
            "negative",
            " ",
            12.0,
            22.0,
            rating=3.5,
            types=["a"],
            updated_at=parse_utc("2030-01-01 00:00:00"),
        ),
        place("nan", "ana x", NAN, 20.0),
        place("beyond", "x y z", 10.0, 91.0),
        place(None, "이름", 10.0, 20.001),
        place(None, None, 10.01, 20.01),
        *[
            place(
                f"chain{(n * 5) % 12:02}",
                "Same  NAME"[: 10 - n // 11],
                30.0,
                40 + n * 0.0004,
            )
            for n in range(12)
        ],
        place("chain03", "samename", 60.0, 60.0),
        place("afar", "S a m e n a m e", 60.0, 60.0001),
    ]
    return rows + rows[:3]


def _make_areas() -> list[dict]:
    names = [
        "ana bo",
        "BO·ana 거리",
        "a b c d e f x y z",
        "ana y",
        "a b",
        None,
        "시장",
        "x q r s t u v w y z",
    ]
    rows = [
        {"area_id": a, "area_name": name, **point(*AREA_CENTRES[a])}
        for a, name in zip(AREA_CENTRES, names)
    ]
    return [
        *rows,
        {"area_id": "XBAD", **point(10.0, NAN)},
        {"area_id": "XSILENT", **point(124.0, 44.0)},
    ]


def _make_population(rng: random.Random) -> list[dict]:
    rows = []
    for area_id, centre in [
        *AREA_CENTRES.items(),
        ("XBAD", (10.0, NAN)),
        ("unlisted", AREA_CENTRES["X1"]),
    ]:
        for _ in range(120):
            day = rng.choice(DAYS)
            hour = rng.choice([0, 1, 12, 18, 19, 23])
            observed_at = parse_utc(
                f"{day} {hour:02}:{rng.choice(['00', '30'])}"
            ) - timedelta(hours=9)
            population = {"XZERO": 0, "XNEG": -rng.randint(1, 3)}.get(
                area_id, rng.choice([300, 900, 2700, 5000])
            )
            rows.append(
                {
                    "base_time": _maybe_replace(rng, observed_at),
                    "base_date": _maybe_replace(rng, day),
                    "base_hour": _maybe_replace(rng, hour),
                    "area_id": _maybe_replace(rng, area_id),
                    "source": rng.choice(
                        [
                            "seoul_citydata_ppltn",
                            "living_population",
                            "telecom",
                            "wifi_sensor",
                            None,
                        ]
                    ),
                    "congestion_level": rng.choice(
                        [" BUSY ", "relaxed", "crowded", "packed", None]
                    ),
                    "population_total": _maybe_replace(
                        rng, population, min(population, 0), min(population, -1)
                    ),
                    "max_population": _maybe_replace(rng, 2 * population),
                    **{
                        column: _maybe_replace(rng, rng.randint(0, 11), -1)
                        for column in (*SEX_COUNTS, *AGE_COUNTS)
                    },
                    "geom": _maybe_replace(
                        rng, point(*centre), point(None, None), point(181.0, 0.0)
                    ),
                    "loaded_at": _maybe_replace(
                        rng,
                        observed_at + timedelta(hours=rng.choice([1, 24, 24.5, 400])),
                    ),
                }
            )
    return rows + rows[::10]


def _make_csv_lines() -> list[dict]:
    lines = [
        "20250302,1,X0,first line,1,1,0",
        '"base_date",base_hour',
        '20250302,23,X0,"say ""hi"", twice", 5 ,"*",""',
        "20250303,0,X1,back\\slash,9223372036854775807,,",
        "20250303,0,X2,a,9223372036854775808,1,1",
        '20250303,0,X2,"open,1,1,1',
        '20250303,0,X2,"a"b,1,1,1',
        "20250229,0,X2,a,1,1,1",
        "2025033,0,X2,a,1,1,1",
        "20250303,24,X2,a,1,1,1",
        "20250303,001,X2,a,1,1,1",
        '20250303,1," ",a,1,1,1',
        "20250303,1,X2,#,+1,1,1",
        "20250303,1,X2,,007,1,1",
        ",,,,,,",
        " ",
        "",
    ]
    numbered_lines = [
        (f"x_v{version}.csv", n + 1, line)
        for version in (1, 2)
        for n, line in enumerate(lines)
    ]
    numbered_lines.append(("x_v3.csv", 2, "20250303,1,X2,corrected,3,1,2"))
    return [
        {
            "line_id": FIRST_ID + n,
            "file_name": name,
            "line_no": line_no,
            "line_text": line,
        }
        for n, (name, line_no, line) in enumerate(numbered_lines)
    ]


def _make_districts() -> list[dict]:
    def box(west, south, east, north) -> list[dict]:
        return [
            point(west, south),
            point(east, south),
            point(east, north),
            point(west, north),
        ]

    concave = [
        point(9.9, 19.9),
        point(10.1, 19.9),
        point(10.1, 20.1),
        point(10.003, 20.001),
        point(9.9, 20.1),
    ]
    rings = [
        box(9.0, 19.0, 10.0, 21.0),
        box(10.0, 19.0, 11.0, 20.0)[::-1],
        box(10.0, 20.0, 11.0, 21.0),
    ]
    rings.append(concave + concave[:1])
    rings += [
        box(-180.0, -90.0, 180.0, 90.0),
        box(9.0, 19.0, 181.0, 21.0),
        [*concave, None],
        concave[:2],
        [],
        None,
    ]
    shapes = [(kind, ring) for kind in ("admin", "trade", None) for ring in rings]
    return [
        {"district_id": FIRST_ID + n, "kind": kind, "ring": ring}
        for n, (kind, ring) in enumerate(shapes)
    ]


def _make_weather(rng: random.Random) -> list[dict]:
    stations = [
        point(10.02, 20.0),
        point(10.02, 20.0),
        point(-179.99, -5.0),
        point(11.0, 21.046),
        point(12.0, 22.044),
    ]
    offsets = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-3, 0)
        for micros in (-1, 0, 1)
    ]
    rows = []
    for n in range(250):
        zone_index = rng.randrange(len(stations))
        hour_start = parse_utc(
            f"{rng.choice(DAYS)} {rng.choice(['00', '12', '18'])}:00"
        ) - timedelta(hours=9)
        rows.append(
            {
                "reading_id": FIRST_ID + n,
                "zone_id": FIRST_ID + zone_index,
                "geom": _maybe_replace(rng, stations[zone_index]),
                "observed_at": hour_start + rng.choice(offsets),
                "weather": _maybe_replace(rng, rng.choice(["rain", "snow"])),
                "temperature_c": rng.choice([-0.1, 0.0, 9.9, 10.0, NAN, None]),
            }
        )
    return rows


def _make_listings() -> list[dict]:
    listings = [
        (
            0,
            "first draft",
            point(10.0, 20.0),
            "2025-02-07 00:00",
            "2025-02-09 00:00",
            "2025-02-01",
        ),
        (
            0,
            "Fair",
            point(10.002, 20.0),
            "2025-02-14 03:00",
            "2025-02-14 09:00",
            "2025-02-17",
        ),
        (1, "tied", point(10.0, 20.0), None, None, "2025-02-10"),
        (
            1,
            "Fair",
            point(10.0, 20.0),
            "2025-02-14 03:59:59.999999",
            "2025-02-14 09:00:00.000001",
            "2025-02-10",
        ),
        (
            2,
            None,
            point(10.0, 20.0),
            "2025-02-07 14:30",
            "2025-02-07 15:30",
            "2025-02-10",
        ),
        (
            3,
            "",
            point(10.0, 20.0),
            "2025-02-07 15:00",
            "2025-02-07 17:00",
            "2025-02-10",
        ),
        (
            4,
            "Centuries",
            point(-179.9999, -5.0),
            "1900-01-01 00:00",
            "2900-01-01 00:00",
            "2025-02-10",
        ),
        (
            5,
            "Instant",
            point(10.0, 20.0),
            "2025-02-14 03:30",
            "2025-02-14 03:30",
            "2025-02-10",
        ),
        (
            6,
            "Nowhere",
            point(NAN, 20.0),
            "2025-02-14 03:00",
            "2025-02-14 09:00",
            "2025-02-10",
        ),
        (
            7,
            "Long ago",
            point(10.0, 20.0),
            "2020-02-14 03:00",
            "2020-02-14 09:00",
            "2025-02-10",
        ),
    ]
    return [
        {
            "listing_id": FIRST_ID + n,
            "event_id": FIRST_ID + event_index,
            "event_name": name,
            "geom": geom,
            "start_time": start and parse_utc(start),
            "end_time": end and parse_utc(end),
            "listed_at": parse_utc(listed_at),
        }
        for n, (event_index, name, geom, start, end, listed_at) in enumerate(listings)
    ]


def _make_ridership(rng: random.Random) -> list[dict]:
    rows = [
        {
            "station_id": FIRST_ID + rng.randrange(3),
            "line_name": rng.choice(["1", "2", None]),
            "geom": _maybe_replace(
                rng, point(rng.choice([10.002, 10.007]), 20.0), point(10.0, NAN)
            ),
            "base_date": rng.choice(DAYS),
            "base_hour": rng.choice([0, 12, 23]),
            "boardings": _maybe_replace(rng, rng.choice([0, 50, 250])),
            "alightings": _maybe_replace(rng, 50),
        }
        for _ in range(100)
    ]
    return rows + rows[::4]


def _make_spend(rng: random.Random) -> list[dict]:
    amounts_by_category = {"flat": [100], "food": [-50, 0, 700, 1300, None], None: [5]}
    keys = [
        (area, day, hour)
        for area in ("X0", "X1", "XZERO")
        for day in DAYS
        for hour in (0, 12)
    ]
    rows = [
        {
            "area_id": area,
            "base_date": day,
            "base_hour": hour,
            "category": category,
            "amount_won": rng.choice(amounts),
        }
        for area, day, hour in keys
        for category, amounts in amounts_by_category.items()
    ]
    return rows + rows[1::9]


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir`` with the edge cases appended."""
    rng = random.Random(11)
    edge_cases_by_table = {
        "target_manifests": _make_manifests(),
        "api_responses": _make_calls(),
        "dim_place": _make_places(),
        "dim_area": _make_areas(),
        "fact_population_hourly": _make_population(rng),
        "population_csv_lines": _make_csv_lines(),
        "district_shapes": _make_districts(),
        "holiday_calendar": [{"base_date": date(2025, 2, 8)}],
        "weather_readings": _make_weather(rng),
        "event_listings": _make_listings(),
        "station_ridership": _make_ridership(rng),
        "card_spend": _make_spend(rng),
    }
    for table_name, rows in edge_cases_by_table.items():
        sample_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{table_name}.parquet")
