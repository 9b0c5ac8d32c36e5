"""Collector monitoring: failure rates, polling gaps and freshness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.collection.calls import (
    AREA_POPULATION,
    PLACE_DETAILS,
    PLACE_SEARCH,
    filter_ok_calls,
    classify_outcome,
)
from footfall.collection.planning import PLACE_MAX_AGE, get_last_successes, targets
from footfall.functions.clock import (
    timestamp_literal,
    seconds_between,
    utc_date,
    window_start,
)

POLL_INTERVAL = timedelta(minutes=10)


def compute_failure_rates(calls: DataFrame) -> DataFrame:
    """Compute call counts by failure type and the overall failure rate, per source and UTC hour."""
    status = F.col("http_status")
    outcome = F.col("outcome")
    hour_start = window_start(F.col("collected_at"), 3_600).alias("hour_start")
    return (
        calls.select(
            "response_id",
            "source",
            hour_start,
            "http_status",
            classify_outcome().alias("outcome"),
        )
        .distinct()
        .groupBy("source", "hour_start")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(outcome == "ok").alias("n_ok"),
            F.count_if(status.between(400, 499)).alias("n_4xx"),
            F.count_if(status >= 500).alias("n_5xx"),
            F.count_if(outcome == "no_response").alias("n_no_response"),
            F.count_if(outcome == "bad_body").alias("n_bad_body"),
        )
        .withColumn(
            "failure_rate", (F.col("n_calls") - F.col("n_ok")) / F.col("n_calls")
        )
    )


def find_polling_gaps(
    calls: DataFrame, max_gap: timedelta = 1.5 * POLL_INTERVAL
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a collector's successful calls for an area.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is pre-aggregated to its
    first and last call. This bounds the window's input rows per day, even for a runaway poller.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)
    buckets = (
        filter_ok_calls(calls, AREA_POPULATION)
        .groupBy(
            "manifest_id",
            "name",
            F.floor(F.unix_micros("collected_at") / max_gap_micros).alias("bucket"),
        )
        .agg(
            F.min("collected_at").alias("gap_end"),
            F.max("collected_at").alias("last_call"),
        )
    )
    target_window = Window.partitionBy("manifest_id", "name").orderBy("bucket")
    return (
        buckets.select(
            "manifest_id",
            "name",
            F.lag("last_call").over(target_window).alias("gap_start"),
            "gap_end",
        )
        .filter(F.unix_micros("gap_end") - F.unix_micros("gap_start") > max_gap_micros)
        .withColumn(
            "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
    )


def compute_target_freshness(
    manifests: DataFrame,
    calls: DataFrame,
    now: datetime,
    max_area_lag: timedelta = 3 * POLL_INTERVAL,
    max_search_lag: timedelta = PLACE_MAX_AGE,
) -> DataFrame:
    """Compute the lag since the last successful call per collector and target. Targets with no success are stale."""
    target_keys = ["manifest_id", "source", "name"]
    is_search = F.col("source") == PLACE_SEARCH
    max_lag_seconds = F.when(is_search, max_search_lag.total_seconds()).otherwise(
        max_area_lag.total_seconds()
    )
    return (
        targets(manifests)
        .select(*target_keys)
        .distinct()
        .join(
            get_last_successes(calls, target_keys, now, PLACE_SEARCH, AREA_POPULATION),
            target_keys,
            "left",
        )
        .withColumn(
            "lag_seconds",
            seconds_between(F.col("last_success"), timestamp_literal(now)),
        )
        .withColumn(
            "stale", F.coalesce(F.col("lag_seconds") > max_lag_seconds, F.lit(True))
        )
    )


def summarize_paid_call_usage(
    calls: DataFrame, cache_ttl: timedelta = PLACE_MAX_AGE
) -> DataFrame:
    """Count calls, distinct targets and simulated cache hits per place service and UTC date.

    A cached response expires ``cache_ttl`` after the start of the poll interval in which it arrived.
    Only a successful call that misses the cache refreshes it, so each target's refreshes are computed
    sequentially. Only the first success per interval is considered, so the array collected for a
    target is bounded by the time range rather than by call volume.
    """
    collected_at = F.col("collected_at")
    ttl_seconds = int(cache_ttl.total_seconds())

    def interval_start(ts: Column) -> Column:
        return F.unix_seconds(window_start(ts, int(POLL_INTERVAL.total_seconds())))

    def is_cache_hit(refresh_ts: Column, call_ts: Column) -> Column:
        return (refresh_ts < call_ts) & (
            interval_start(call_ts) < interval_start(refresh_ts) + ttl_seconds
        )

    def append_on_miss(acc: Column, success_ts: Column) -> Column:
        is_cached = is_cache_hit(F.try_element_at(acc, F.lit(-1)), success_ts)
        return F.when(is_cached, acc).otherwise(F.array_append(acc, success_ts))

    paid_calls = (
        calls.filter(F.col("source").isin(PLACE_SEARCH, PLACE_DETAILS))
        .select(
            "response_id",
            "source",
            "name",
            "collected_at",
            classify_outcome().alias("outcome"),
        )
        .distinct()
    )
    first_successes = (
        paid_calls.filter(F.col("outcome") == "ok")
        .groupBy("source", "name", interval_start(collected_at))
        .agg(F.min(collected_at).alias("at"))
    )
    refresh_times = F.aggregate(
        F.sort_array(F.collect_list("at")),
        F.array().cast("array<timestamp>"),
        append_on_miss,
    )
    # A refresh can serve calls in its own TTL-length period and the next, so each call is checked against at most two.
    refreshes_by_period = (
        first_successes.groupBy("source", "name")
        .agg(refresh_times.alias("chain"))
        .select(
            "source",
            "name",
            F.explode("chain").alias("at"),
            F.explode(F.lit([0, 1])).alias("ahead"),
        )
        .groupBy(
            "source",
            "name",
            (F.floor(interval_start(F.col("at")) / ttl_seconds) + F.col("ahead")).alias(
                "period"
            ),
        )
        .agg(F.collect_list("at").alias("refills"))
    )
    is_avoidable = F.exists(
        "refills", lambda refresh_ts: is_cache_hit(refresh_ts, collected_at)
    )
    return (
        paid_calls.withColumn(
            "period", F.floor(interval_start(collected_at) / ttl_seconds)
        )
        .join(refreshes_by_period, ["source", "name", "period"], "left")
        .groupBy("source", utc_date(F.col("collected_at")).alias("utc_date"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("name").alias("n_targets"),
            F.count_if(is_avoidable).alias("n_avoidable"),
        )
        .withColumn("avoidable_share", F.col("n_avoidable") / F.col("n_calls"))
    )
