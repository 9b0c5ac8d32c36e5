"""Transports that fetch responses for a DataFrame of requests, from live APIs or recorded calls.

A transport is any callable that returns exactly one row per request, with three additional columns:
``http_status`` (null if there was no response), ``answer`` (the raw response body) and ``error``.
"""

from __future__ import annotations

import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.text import REDACTED
from footfall.operators.joins import broadcast_if_small
from footfall.operators.picking import max_row_per_key
from footfall.session import materialize

Transport = Callable[[DataFrame], DataFrame]

# Placeholder for the API key in a request URL. It is substituted only in the task that sends the request.
KEY_PLACEHOLDER = "{KEY}"

# Places API headers for the API key and the response field mask.
KEY_HEADER = "X-Goog-Api-Key"
FIELD_MASK_HEADER = "X-Goog-FieldMask"

TIMEOUT_SECONDS = 30
MAX_CONCURRENCY = 8

RETRY_SKIPPED_MESSAGE = (
    "not sent, as a failed attempt of the same task may have made the call"
)

_CHUNK_BYTES = 64 << 10


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest recorded response for each request's target, also matching ``manifest_id`` if present.

    Calls are selected by ID and timestamp alone, so only the selected response bodies are shuffled.
    """

    calls: DataFrame

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        join_keys = [
            name
            for name in ("manifest_id", "source", "name")
            if name in requests_df.columns
        ]
        latest_df = max_row_per_key(
            self.calls, join_keys, ["collected_at", "response_id"]
        ).drop("collected_at")
        selected_df = materialize(
            requests_df.join(latest_df, join_keys, "left"), "chosen-answers"
        )
        responses_df = self.calls.join(
            broadcast_if_small(selected_df.select("response_id")),
            "response_id",
            "left_semi",
        )
        responses_df = responses_df.select(
            "response_id", "http_status", F.col("body").alias("answer"), "error"
        ).distinct()
        joined_df = selected_df.join(responses_df, "response_id", "left")
        error = F.when(F.col("response_id").isNull(), "no recorded answer").otherwise(
            F.col("error")
        )
        return joined_df.select(
            *requests_df.columns, "http_status", "answer", error.alias("error")
        )


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live APIs from the executors, once per request and without retries.

    ``keys`` maps each source to its API key. Requests are split across ``max_concurrency`` tasks that
    each send sequentially, which caps the number in flight. Failures are returned as rows, and API keys
    are redacted from the result. ``timeout_seconds`` limits the total duration of a request, even if the
    response is still streaming. If Spark retries a task, its requests are marked as failed without being
    sent, to avoid double billing. Materialize the result before reusing it, as every action resends them.
    """

    keys: Mapping[str, str] = field(repr=False)
    max_concurrency: int = MAX_CONCURRENCY
    timeout_seconds: float = TIMEOUT_SECONDS
    open_url: Callable = urllib.request.urlopen

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        # Pickle this module by value so the package does not need to be installed on the executors.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        response_schema = StructType.fromDDL(
            "http_status int, answer string, error string"
        )
        worker = _HttpWorker(dict(self.keys), self.timeout_seconds, self.open_url)
        # The sort consumes the whole partition first, so a shuffle fetch failure cannot abort a task between requests.
        partitioned_df = requests_df.repartition(
            self.max_concurrency
        ).sortWithinPartitions("source", "name")
        return partitioned_df.mapInArrow(
            worker.answer_batches, StructType([*requests_df.schema, *response_schema])
        )


class _HttpWorker:
    """Executor-side HTTP client for :class:`HttpTransport`."""

    def __init__(
        self, keys: dict[str, str], timeout_seconds: float, open_url: Callable
    ):
        self.keys = keys
        self.timeout_seconds = timeout_seconds
        self.open_url = open_url

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        response_fields = (
            ("http_status", pa.int32()),
            ("answer", pa.string()),
            ("error", pa.string()),
        )
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            responses = [
                (None, None, RETRY_SKIPPED_MESSAGE) if is_retry else self.answer(row)
                for row in batch.to_pylist()
            ]
            for index, (name, data_type) in enumerate(response_fields):
                batch = batch.append_column(
                    name,
                    pa.array([response[index] for response in responses], data_type),
                )
            yield batch

    def answer(self, request: dict) -> tuple[int | None, str | None, str | None]:
        api_key = self.keys.get(request["source"])
        if not api_key:
            return None, None, f"no service key for {request['source']}"

        def redact(text: str) -> str:
            return text.replace(api_key, REDACTED).replace(
                quote(api_key, safe=""), REDACTED
            )

        try:
            status, body = self.send_in_time(request, api_key)
        except Exception as exc:
            return None, None, redact(f"{type(exc).__name__}: {exc}")
        return (
            status,
            redact(body),
            f"status {status} from {request['url']}" if status >= 400 else None,
        )

    def send_in_time(self, request: dict, api_key: str) -> tuple[int, str]:
        """Send a request in a daemon thread to enforce a total timeout, as socket timeouts reset on every packet."""
        deadline = time.monotonic() + self.timeout_seconds
        future = Future()

        def send_request() -> None:
            try:
                future.set_result(self.send(request, api_key, deadline))
            except Exception as exc:
                future.set_exception(exc)

        thread = threading.Thread(target=send_request, daemon=True)
        thread.start()
        thread.join(self.timeout_seconds)
        if time.monotonic() >= deadline:
            raise TimeoutError(f"no complete answer within {self.timeout_seconds} s")
        return future.result()

    def send(self, request: dict, api_key: str, deadline: float) -> tuple[int, str]:
        url = request["url"].replace(KEY_PLACEHOLDER, quote(api_key, safe=""))
        http_request = urllib.request.Request(url, method=request["method"])
        if KEY_PLACEHOLDER not in request["url"]:
            http_request.add_unredirected_header(KEY_HEADER, api_key)
        if request["field_mask"] is not None:
            http_request.add_header(FIELD_MASK_HEADER, request["field_mask"])
        if request["body"] is not None:
            http_request.data = request["body"].encode()
            http_request.add_header("Content-Type", "application/json")
        try:
            response = self.open_url(http_request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = bytearray()
            while time.monotonic() < deadline and (
                chunk := response.read1(_CHUNK_BYTES)
            ):
                body += chunk
            return response.status, body.decode(errors="replace")
