"""Tests for the collector, its transports, the archive and raw table recovery."""

from __future__ import annotations

import io
import json
import time as clock
import urllib.error
import urllib.response
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext

from footfall.collection import collector, details, discovery, planning, raw, retention
from footfall.plans import collection as plans
from footfall.plans import quality
from footfall.sources import tables
from footfall.sources.archive import Archive, ManagedArchive
from footfall.sources.transport import (
    RETRY_SKIPPED_MESSAGE,
    HttpTransport,
    RecordedTransport,
)
from tests.rows import parse_utc, make_api_call, get_file_mtimes, make_df, values
from tests.stops import stop_at

NOW = parse_utc("2025-03-03 12:00")

# These API keys are fake and only used in tests.
API_KEYS = {
    "google_places": "made-up-place-key",
    "seoul_population": "made/up+city-key",
}


def make_fake_urlopen():
    """Return a fake urlopen that echoes the request, or simulates the failure selected by the target name."""

    def open_url(request, timeout):
        url = request.full_url
        if url.endswith("slow"):
            raise TimeoutError(f"no answer from {url}")
        if url.endswith("busy"):
            raise urllib.error.HTTPError(
                url, 429, "busy", {}, io.BytesIO(f"try {url} later".encode())
            )
        echo = {
            "method": request.method,
            "url": url,
            "timeout": timeout,
            "headers": dict(request.header_items()),
        }
        body = (
            "<html>"
            if url.endswith("page")
            else json.dumps({**echo, "sent": json.loads(request.data or "null")})
        )
        return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, 200)

    return open_url


def test_live_run_continues_after_failures_and_redacts_api_keys(spark, warehouse):
    manifests = make_df(
        spark,
        "target_manifests",
        [(1, ["가 카페"], ["slow", "나 /", "busy", "page"]), (2, None, [])],
    )
    transport = HttpTransport(API_KEYS, max_concurrency=2, open_url=make_fake_urlopen())
    report = collector.run_collection(manifests, NOW, warehouse.folder, transport)
    assert values(report) == [
        (1, 1, 1, 2, ["slow", "busy", "page"], 207),
        (2, 0, 0, 0, [], 200),
    ]

    search, area = (
        json.loads(warehouse.table(spec).read().first().raw_json)
        for spec in raw.RAW_TABLES.values()
    )
    assert (
        search["method"],
        search["timeout"],
        search["headers"]["X-goog-api-key"],
    ) == ("POST", 30, "***")
    assert search["sent"] == {
        "textQuery": "가 카페",
        "languageCode": "ko",
        "regionCode": "KR",
    }
    assert (
        area["url"] == "http://city.example/***/json/citydata_ppltn/1/5/%EB%82%98%20/"
    )

    failures = values(
        warehouse.table(tables.FAILED_CALLS).read(),
        "name",
        "http_status",
        "outcome",
        "error",
    )
    expected_outcomes = [
        ("busy", 429, "http_error"),
        ("page", 200, "bad_body"),
        ("slow", None, "no_response"),
    ]
    assert [row[:3] for row in failures] == expected_outcomes
    assert "city-key" not in f"{failures}{transport}"


def test_missing_api_keys_fail_all_targets_without_sending_requests(
    spark, warehouse, awkward_tables, monkeypatch
):
    for env_var in plans.API_KEY_ENV_VARS.values():
        monkeypatch.delenv(env_var, raising=False)
    started_at = datetime.now(timezone.utc)
    fetched = plans.live_api_fetch(
        spark, awkward_tables, warehouse.folder, max_concurrency=1
    )
    targets = plans.collection_targets(spark, awkward_tables)
    assert values(fetched, *targets.columns) == values(targets)
    assert all(
        error.startswith("no service key") for (error,) in values(fetched, "error")
    )

    recorded = warehouse.read("api_responses")
    assert values(recorded, *targets.columns) == values(targets)
    assert all(time >= started_at for (time,) in values(recorded, "collected_at"))


def test_slow_response_times_out_at_deadline(spark):
    class SlowStream(io.BytesIO):
        def read1(self, size):
            clock.sleep(0.05)
            return b" "

    def open_url(request, timeout):
        if request.full_url.endswith("mute"):
            clock.sleep(20)
        return urllib.response.addinfourl(
            SlowStream() if request.data else io.BytesIO(b"{}"),
            {},
            request.full_url,
            200,
        )

    targets = planning.targets(
        make_df(spark, "target_manifests", [(1, ["endless"], ["mute", "quick"])])
    )
    fetched = collector.fetch(
        targets,
        NOW,
        HttpTransport(
            API_KEYS, max_concurrency=1, timeout_seconds=1, open_url=open_url
        ),
    )
    timeout_error = "TimeoutError: no complete answer within 1 s"
    assert values(fetched, "name", "error") == [
        ("endless", timeout_error),
        ("mute", timeout_error),
        ("quick", None),
    ]


def test_retried_task_sends_no_requests(spark, monkeypatch):
    requests = planning.with_requests(
        planning.targets(make_df(spark, "target_manifests", [(1, ["q"], ["a"])]))
    )
    batches = requests.toArrow().to_batches()
    sent_requests = []
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(attemptNumber=lambda: 1)
    )
    monkeypatch.setattr(
        type(requests),
        "mapInArrow",
        lambda _, func, schema: pa.Table.from_batches(func(batches)),
    )
    responses = HttpTransport(
        API_KEYS, open_url=lambda request, timeout: sent_requests.append(request)
    )(requests)
    assert (
        responses["error"].to_pylist() == [RETRY_SKIPPED_MESSAGE] * 2
        and not sent_requests
    )


def test_rerun_after_interruption_is_idempotent(spark, warehouse):
    manifests = make_df(spark, "target_manifests", [(1, ["q", "q"], ["a", "busy"])])
    with stop_at(tables.POPULATION_RAW):
        collector.run_collection(
            manifests,
            NOW,
            warehouse.folder,
            HttpTransport(API_KEYS, 1, open_url=make_fake_urlopen()),
        )
    for _ in range(2):
        report = collector.run_collection(
            manifests, NOW, warehouse.folder, HttpTransport({}, 1)
        )
        assert values(report) == [(1, 2, 1, 3, ["busy"], 207)]
    table_specs = (
        tables.RECORDED_CALLS,
        tables.PLACES_RAW,
        tables.POPULATION_RAW,
        tables.FAILED_CALLS,
    )
    assert [warehouse.table(spec).read().count() for spec in table_specs] == [
        4,
        2,
        1,
        1,
    ]


def test_search_cache_expires_after_one_week_and_reports_reflect_call_log(
    spark, warehouse, empty_tables
):
    manifests = make_df(
        spark, "target_manifests", [(1, ["q"], ["busy"]), (2, ["q"], None)]
    )
    transport = HttpTransport(API_KEYS, 1, open_url=make_fake_urlopen())
    first_run_at = parse_utc("2025-02-24 12:00")
    before_expiry = parse_utc("2025-03-03 11:59:59")

    def collect_outcomes(time):
        config = collector.RunConfig(
            warehouse, time, transport, planning.Endpoints(search_fields="minimal")
        )
        return [
            row[2:]
            for row in values(collector.run_with_cache(manifests, config), *columns)
        ]

    columns = ("manifest_id", "ordinal", "outcome", "last_success")
    assert collect_outcomes(first_run_at) == [
        ("ok", first_run_at),
        ("http_error", None),
        ("skipped", first_run_at),
    ]
    assert collect_outcomes(before_expiry) == [
        ("skipped", first_run_at),
        ("http_error", None),
        ("skipped", first_run_at),
    ]
    assert (
        collect_outcomes(NOW)
        == collect_outcomes(NOW)
        == [("ok", NOW), ("http_error", None), ("skipped", NOW)]
    )

    field_mask = json.loads(warehouse.table(tables.PLACES_RAW).read().first().raw_json)[
        "headers"
    ]["X-goog-fieldmask"]
    assert (
        field_mask == "places.id,places.formattedAddress,places.location,places.types"
    )
    runs = plans.collection_run_report(spark, empty_tables, warehouse.folder)
    assert values(runs, "started_at", "places_ok", "n_errors") == [
        (first_run_at, 1, 1),
        (before_expiry, 0, 1),
        (NOW, 1, 1),
    ]
    rates = quality.api_failure_rate(spark, empty_tables, warehouse.folder)
    assert set(values(rates, "source", "failure_rate")) == {
        ("google_places", 0.0),
        ("seoul_population", 1.0),
    }


def test_dry_run_returns_one_response_per_target(spark, awkward_tables):
    fetched = plans.api_fetch(spark, awkward_tables)
    targets = plans.collection_targets(spark, awkward_tables)
    assert values(fetched, *targets.columns) == values(targets)
    assert ("never called", "no_response", "no recorded answer") in values(
        fetched, "name", "outcome", "error"
    )


def test_recorded_transport_returns_latest_call_even_if_failed(spark):
    recorded = [
        make_api_call(1, "google_places", "q", "2025-03-01", {}),
        make_api_call(
            3,
            "google_places",
            "q",
            "2025-03-02",
            None,
            http_status=500,
            error="at FAKEKEYmadeup/x",
        ),
        make_api_call(2, "google_places", "q", "2025-03-02", {}),
    ]
    transport = RecordedTransport(make_df(spark, "api_responses", recorded))
    targets = planning.targets(
        make_df(spark, "target_manifests", [(1, ["q", "q"], None)])
    )
    fetched = collector.fetch(targets, NOW, transport)
    assert values(fetched, "outcome", "error") == [("http_error", "at ***/x")] * 2


def test_replay_reads_both_layouts_and_prunes_date_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    body = '{\n  "places": [{"id": "가"}]\n}'
    for response_id, time in enumerate(
        ["2025-03-01 10:00:00.000001", "2025-03-02 00:00"]
    ):
        archive.append(
            make_df(
                spark,
                "api_responses",
                [make_api_call(response_id, "google_places", " a/b", time, body)],
            )
        )
    partition_dir = tmp_path / "source=google_places/date=2025-03-01/hour=10"
    (partition_dir / "part-x+y 1%-20250301T100005Z.json").write_text(
        body, encoding="utf-8"
    )

    replayed = raw.replay_archive(archive, end=date(2025, 3, 1))
    assert values(replayed) == [
        (
            parse_utc("2025-03-01 10:00:00.000001"),
            "google_places_text_search",
            " a/b",
            "가",
            body,
        ),
        (
            parse_utc("2025-03-01 10:00:05"),
            "google_places_text_search",
            "part-x+y 1%",
            "가",
            body,
        ),
    ]
    assert all("2025-03-01" in path for path in replayed.inputFiles())
    assert all(
        "가" in (tmp_path / file).read_text(encoding="utf-8")
        for file in get_file_mtimes(tmp_path)
    )


@pytest.mark.parametrize("own", [True, False])
def test_retention_drops_only_expired_payloads(spark, tmp_path, own):
    archive = ManagedArchive(spark) if own else Archive(spark, str(tmp_path))
    times = [
        "2024-03-02 23:00",
        "2024-03-03 12:00",
        "2024-03-03 12:00:00.000001",
        "2024-03-03 13:00",
    ]
    archive.append(
        make_df(
            spark,
            "api_responses",
            [
                make_api_call(n, "s", "x", time, '{"가":1}')
                for n, time in enumerate(times)
            ],
        )
    )
    mtimes_before = get_file_mtimes(archive.folder.path)

    assert values(retention.preview_expiry(archive, NOW), "n_expired") == [(1,), (1,)]
    assert get_file_mtimes(archive.folder.path) == mtimes_before
    report = retention.apply_expiry(archive, NOW)
    n_hidden, deletable_folders = (
        (0, []) if own else (1, [f"{tmp_path}/source=s/date=2024-03-02/hour=23"])
    )
    assert values(report) == [
        ("s", date(2024, 3, 2), 1, 1, 0, 9, n_hidden, deletable_folders),
        ("s", date(2024, 3, 3), 3, 1, 2, 9, n_hidden, []),
    ]
    assert values(archive.read(), "response_id") == [(2,), (3,)]
    assert values(retention.apply_expiry(archive, NOW), "n_expired") == [(0,)] * (
        1 + n_hidden
    )

    unchanged_files = dict(
        mtimes_before.items() & get_file_mtimes(archive.folder.path).items()
    )
    assert (
        [Path(file).parent.name for file in unchanged_files] == ["hour=13"]
        if own
        else unchanged_files == mtimes_before
    )
    assert archive.expired_folders() == (
        [] if own else ["source=s/date=2024-03-02/hour=23"]
    )


def test_recovery_distinguishes_calls_with_identical_content(
    spark, warehouse, tmp_path
):
    calls = make_df(
        spark,
        "api_responses",
        [make_api_call(n, "seoul_population", "x", "2025-03-03", {}) for n in range(3)],
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.append(calls)
    raw.append_raw(warehouse, calls.filter("response_id = 1"), "seoul_population")
    assert values(raw.recover(warehouse, archive)) == [
        ("seoul_population", date(2025, 3, 3), 3, 1, 2, 3)
    ]
    assert values(raw.recover(warehouse, archive), "n_recovered", "n_after") == [(0, 3)]


def test_replay_reads_single_payload_files_that_spark_treats_as_hidden(spark, tmp_path):
    partition_dir = (
        tmp_path / "an archive/source=seoul_population/date=2025-03-01/hour=10"
    )
    partition_dir.mkdir(parents=True)
    names = [".dot", "_a=b", "_가 1%", "plain"]
    for name in names:
        (partition_dir / f"{name}-20250301T100005Z.json").write_text(
            f'{{\n  "가": "{name}"\n}}', encoding="utf-8"
        )
    replayed = raw.replay_archive(Archive(spark, str(tmp_path / "an archive")))
    assert values(replayed, "name", "raw_json") == [
        (name, f'{{\n  "가": "{name}"\n}}') for name in names
    ]


def test_weekly_refresh_fetches_only_stale_places_and_keeps_rows_on_failure(
    spark, warehouse
):
    old = parse_utc("2025-01-01")
    recent = parse_utc("2025-03-01")
    last_updated = {"answers": old, "fails": old, "fresh": recent}
    places_table = warehouse.table(tables.PLACES)
    places_table.append(
        make_df(
            spark,
            "dim_place",
            [
                {"place_id": p, "rating": 3.0, "updated_at": last_updated[p]}
                for p in last_updated
            ],
        )
    )
    responses = [
        make_api_call(n, "place_details", p, "2025-01-01", {"id": p, "rating": 5})
        for n, p in enumerate(last_updated)
    ]
    recorded = make_df(spark, "api_responses", responses).filter("name != 'fails'")

    report = details.refresh_details(
        warehouse, recorded, NOW, RecordedTransport(recorded)
    )
    assert values(report) == [
        ("answers", old, "ok", NOW),
        ("fails", old, "no_response", old),
    ]
    assert values(places_table.read(), "place_id", "rating") == [
        ("answers", 5.0),
        ("fails", 3.0),
        ("fresh", 3.0),
    ]
    assert values(Archive.of(warehouse).read(), "name") == [("answers",)]
    rerun_report = details.refresh_details(
        warehouse, recorded, NOW, RecordedTransport(recorded)
    )
    assert values(rerun_report, "place_id") == [("fails",)]


def test_plans_nearby_search_for_each_low_coverage_area(spark):
    places = make_df(
        spark, "dim_place", [{"place_id": "P1", "lng": 127.0, "lat": 37.5}] * 2
    )
    areas = make_df(
        spark,
        "dim_area",
        [
            ("A1", None, 37.5, 127.0),
            ("A2", None, 36.5, 128.0),
            ("A3", None, None, None),
        ],
    )
    ((area_id, body),) = values(
        discovery.plan_nearby_searches(places, areas, 500, 1, ["cafe"]),
        "area_id",
        "body",
    )
    assert area_id == "A2"
    assert json.loads(body) == {
        "includedTypes": ["cafe"],
        "locationRestriction": {
            "circle": {
                "center": {"latitude": 36.5, "longitude": 128.0},
                "radius": 500.0,
            }
        },
        "languageCode": "ko",
        "regionCode": "KR",
    }
