"""Tests comparing column expressions with their Python equivalents."""

from __future__ import annotations

from datetime import date
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from footfall.functions import clock, geo, measures, payload, text
from footfall.sources.archive import object_key
from tests.rows import parse_utc, make_df, distance_metres


def evaluate_expression(spark, data_type: str, inputs, expression) -> list:
    df = make_df(spark, f"n int, value {data_type}", enumerate(inputs))
    return (
        df.select("n", expression(F.col("value")).alias("out"))
        .toArrow()
        .sort_by("n")["out"]
        .to_pylist()
    )


def assert_expression_cases(spark, data_type: str, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def test_is_json_object_accepts_only_single_complete_object(spark):
    # The malformed bodies are synthetic test data.
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a":1,"a":2}', '{"\\uac00":"}"}']
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{",
        "{}}",
        "{}]",
        "{},{}",
        "{} x",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
    ]
    assert_expression_cases(
        spark,
        "string",
        payload.is_json_object,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_parse_array_elements_requires_complete_object(spark):
    # The malformed bodies are synthetic test data.
    cases = {
        '{"a":[1,{"b":2},null]}': ["1", '{"b":2}', None],
        '{"a":[]}': [],
        '{"a":7}': None,
        "{}": None,
        None: None,
    }
    cases |= dict.fromkeys(
        [
            '{"a":[1]',
            '{"a":[1]} x',
            '{"a":[1]},{}',
            '[{"a":[1]}]',
            '{"a":[1]}]',
            "]",
            "null",
        ]
    )
    assert_expression_cases(
        spark, "string", lambda body: payload.parse_array_elements(body, "a"), cases
    )


def test_first_place_id_does_not_fall_back_to_later_results(spark):
    cases = {
        "{}": None,
        '{"places":[]}': None,
        '{"places":[{},{"id":"b"}]}': None,
        '{"places":[{"id":"a"},3]}': "a",
    }
    assert_expression_cases(spark, "string", payload.first_place_id, cases)


def test_quote_path_matches_urllib_quote(spark):
    names = ["".join(map(chr, range(1, 128))), "가람·나루 지구/북", "%2F%7E+", "😀", ""]
    assert_expression_cases(
        spark, "string", text.quote_path, {name: quote(name) for name in names}
    )


def test_parse_count_accepts_only_ascii_digits_within_long_range(spark):
    cases = {
        "0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    } | dict.fromkeys(["-1", "1\n", "５", ""])
    assert_expression_cases(spark, "string", text.parse_count, cases)


def test_tokenize_name_ignores_case_order_and_separators(spark):
    cases = {
        "Bo·ANA/ana 광장": ["ana", "bo"],
        "가1 -- 광장길": ["가1", "광장길"],
        "*": [],
        None: None,
    }
    assert_expression_cases(
        spark, "string", lambda name: text.tokenize_name(name, ["광장"]), cases
    )


def test_parse_instant_requires_utc_offset_and_valid_date(spark):
    cases = {
        "2025-03-03T00:00:00+09:00": parse_utc("2025-03-02 15:00"),
        "2025-03-03T00:00Z": parse_utc("2025-03-03 00:00"),
        "2025-03-03T00:00:00.25-0130": parse_utc("2025-03-03 01:30:00.25"),
        "2025-03-03T00:00:00": None,
        "2025-02-29T00:00:00Z": None,
        "now": None,
    }
    assert_expression_cases(spark, "string", clock.parse_instant, cases)


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        clock.timestamp_literal(parse_utc("2025-01-01").replace(tzinfo=None))


def test_object_key_uses_utc_during_session_time_zone_dst_gap(spark):
    key = "raw/source=s/date=2025-03-09/hour=02/_가_나-20250309T023005Z.json"
    assert_expression_cases(
        spark,
        "timestamp",
        lambda t: object_key(F.lit("s"), F.lit(" 가/나"), t),
        {parse_utc("2025-03-09 02:30:05.999"): key},
    )


def test_weekday_names(spark):
    assert_expression_cases(
        spark,
        "date",
        clock.weekday_name,
        {date(2024, 1, 1): "Monday", date(2024, 1, 7): "Sunday", None: None},
    )


def test_grid_cell_includes_west_edge(spark):
    cases = {
        126.07: 12607,
        126.069999: 12606,
        0.0: 0,
        -0.000001: -1,
        -0.01: -1,
        -0.010001: -2,
    }
    assert_expression_cases(
        spark, "double", lambda lng: geo.grid_index(lng, 0.01), cases
    )


def test_distance_is_great_circle_and_null_for_missing_coordinate(spark):
    longitudes = [179.999, -179.999, -0.001, None]
    actual = evaluate_expression(
        spark,
        "double",
        longitudes,
        lambda _: geo.distance_m("179.999D", "10D", "value", "10D"),
    )
    assert actual == pytest.approx(
        [*(distance_metres((179.999, 10), (lng, 10)) for lng in longitudes[:-1]), None],
        abs=1e-6,
    )


def test_band_lower_bound_is_inclusive(spark):
    cases = {-1.0: "a", 25.0: "b", 49.9: "b", 100.0: "c", None: None}
    assert_expression_cases(
        spark, "double", lambda value: measures.band(value, [25, 50], "abc"), cases
    )
