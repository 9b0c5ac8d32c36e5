"""Classify API call outcomes and summarize collector runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.payload import is_json_object
from footfall.functions.text import redact

# Source names used in call records and in the archive.
PLACE_SEARCH = "google_places"
PLACE_DETAILS = "place_details"
AREA_POPULATION = "seoul_population"
CITY_DATA = "city_data"

# Maps source names to the labels used in the source column of warehouse tables.
FEED_LABELS = {
    PLACE_SEARCH: "google_places_text_search",
    AREA_POPULATION: "seoul_citydata_ppltn",
}

# Regex matching API keys in the error messages of recorded calls.
SERVICE_KEY_PATTERN = "FAKEKEY[A-Za-z0-9]*"

# HTTP status codes reported for a collector run.
STATUS_SUCCESS = 200
STATUS_PARTIAL_FAILURE = 207


def classify_outcome() -> Column:
    """Classify a call as ``no_response``, ``http_error``, ``bad_body`` or ``ok``, in that order of precedence."""
    return (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .when(is_json_object(F.col("body")), "ok")
        .otherwise("bad_body")
    )


def filter_answered_calls(calls: DataFrame, *sources: str) -> DataFrame:
    """Return calls with an HTTP status below 400, regardless of body, optionally restricted to ``sources``."""
    source_calls = calls.filter(F.col("source").isin(*sources)) if sources else calls
    return source_calls.filter("http_status < 400")


def filter_ok_calls(calls: DataFrame, *sources: str) -> DataFrame:
    """Return calls with an HTTP status below 400 and a JSON object body, optionally restricted to ``sources``."""
    return filter_answered_calls(calls, *sources).filter(is_json_object(F.col("body")))


def deduplicate_deliveries(calls: DataFrame) -> DataFrame:
    """Select each call's ids, target, timestamp and body, dropping duplicate deliveries."""
    return calls.select(
        "response_id", "manifest_id", "source", "name", "collected_at", "body"
    ).distinct()


def get_distinct_payloads(calls: DataFrame, *sources: str) -> DataFrame:
    """Return the deduplicated payloads of successful calls."""
    return deduplicate_deliveries(filter_ok_calls(calls, *sources))


def with_outcome(calls: DataFrame, key_pattern: str = SERVICE_KEY_PATTERN) -> DataFrame:
    """Add ``outcome`` and sanitize ``error``: null on success, otherwise the failure reason with API keys redacted."""
    failure_reason = F.coalesce(redact(F.col("error"), key_pattern), "outcome")
    return calls.withColumn("outcome", classify_outcome()).withColumn(
        "error", F.when(F.col("outcome") != "ok", failure_reason)
    )


def classify_and_deduplicate(
    calls: DataFrame, key_pattern: str = SERVICE_KEY_PATTERN
) -> DataFrame:
    """Add ``outcome`` and deduplicate calls. Bodies are validated and dropped first to keep them out of the shuffle."""
    return with_outcome(calls, key_pattern).drop("body").distinct()


def build_dead_letters(classified_calls: DataFrame) -> DataFrame:
    """Filter classified calls to failures and select the dead-letter table columns."""
    output_cols = (
        "response_id",
        "manifest_id",
        "source",
        "name",
        "collected_at",
        "http_status",
        "outcome",
        "error",
    )
    return classified_calls.filter(F.col("outcome") != "ok").select(*output_cols)


def collect_ordered_failures(label: Column) -> Column:
    """Aggregate the labels of failed calls into an array in call order. Successful calls are never collected."""
    failure = F.when(
        F.col("outcome") != "ok",
        F.struct("ordinal", "response_id", label.alias("label")),
    )
    return F.sort_array(F.collect_list(failure))["label"]


def derive_run_status(failures_col: str) -> Column:
    """Derive a run's status from its failures. A run where every call failed still completed, so it reports 207."""
    return F.when(F.size(failures_col) > 0, STATUS_PARTIAL_FAILURE).otherwise(
        STATUS_SUCCESS
    )


def build_run_reports(calls: DataFrame) -> DataFrame:
    """Summarize each recorded run: start time, success counts by source, failed targets and status."""
    source = F.col("source")
    is_ok = F.col("outcome") == "ok"
    call_cols = ("run_id", "response_id", "ordinal", "source", "name", "collected_at")
    return (
        calls.select(*call_cols, classify_outcome().alias("outcome"))
        .distinct()
        .groupBy("run_id")
        .agg(
            F.min("collected_at").alias("started_at"),
            F.count_if(is_ok & (source == PLACE_SEARCH)).alias("places_ok"),
            F.count_if(is_ok & (source == AREA_POPULATION)).alias("population_ok"),
            F.count_if(is_ok & ~source.isin(PLACE_SEARCH, AREA_POPULATION)).alias(
                "other_ok"
            ),
            F.count_if(~is_ok).alias("n_errors"),
            collect_ordered_failures(F.concat_ws(":", "source", "name")).alias(
                "failed_targets"
            ),
        )
        .withColumn("status", derive_run_status("failed_targets"))
    )
