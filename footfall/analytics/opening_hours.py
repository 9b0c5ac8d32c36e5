"""Crowding during and outside each place's opening hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.dashboard import filter_scored_hours
from footfall.functions.clock import WEEKDAYS
from footfall.functions.payload import evaluate_once, parse_array_elements

_HOURS_PER_WEEK = 7 * 24
_MINUTES_PER_WEEK = 60 * _HOURS_PER_WEEK
_PERIOD_SCHEMA = "open struct<day:int,hour:int,minute:int>, close struct<day:int,hour:int,minute:int>"


def build_weekly_schedules(places: DataFrame) -> DataFrame:
    """Build ``open_hours``, seven daily bitmasks starting on Sunday, for each place with opening periods.

    A bit is set if the place is open at the start of that hour. A period ends at the next occurrence of its
    closing time, wrapping past midnight or the end of the week. No closing time means always open.
    """

    def to_minute_of_week(boundary: str) -> Column:
        day, hour, minute = (
            F.zeroifnull(f"period.{boundary}.{unit}").cast("long")
            for unit in ("day", "hour", "minute")
        )
        return (day * 24 + hour) * 60 + minute

    open_minute = to_minute_of_week("open")
    duration_minutes = (
        F.pmod(to_minute_of_week("close") - open_minute - 1, F.lit(_MINUTES_PER_WEEK))
        + 1
    )
    close_minute = open_minute + F.when(
        F.isnull("period.close"), _MINUTES_PER_WEEK
    ).otherwise(duration_minutes)
    first_hour = F.ceil(open_minute / 60)
    last_hour = F.ceil(close_minute / 60) - 1

    open_hours = (
        places.dropna(subset="place_id")
        .select(
            "place_id",
            F.explode(
                parse_array_elements(F.col("regular_opening_hours"), "periods")
            ).alias("text"),
        )
        .select(
            "place_id",
            evaluate_once(F.from_json("text", _PERIOD_SCHEMA)).alias("period"),
        )
        .filter(F.isnotnull("period.open"))
        .select(
            "place_id",
            F.explode_outer(
                F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))
            ).alias("hour"),
        )
        .select(
            "place_id", F.pmod("hour", F.lit(_HOURS_PER_WEEK)).cast("int").alias("hour")
        )
    )
    day_masks = [
        F.expr(f"bit_or(if(hour div 24 = {day}, shiftleft(1, hour - {24 * day}), 0))")
        for day in range(7)
    ]
    return open_hours.groupBy("place_id").agg(F.array(*day_masks).alias("open_hours"))


def compute_crowding_by_open_status(mart: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the count and mean index of open and closed hours for each place."""
    status_conditions = {"open": F.col("is_open"), "closed": ~F.col("is_open")}
    row_counts = {
        status: F.sum(F.when(condition, F.col("n_rows")).otherwise(0))
        for status, condition in status_conditions.items()
    }
    index_sums = {
        status: F.sum(F.when(condition, F.col("index_sum")))
        for status, condition in status_conditions.items()
    }
    return (
        _aggregate_by_schedule_slot(mart, places)
        .groupBy("place_id")
        .agg(
            *[row_counts[status].alias(f"n_{status}") for status in status_conditions],
            *[
                F.try_divide(index_sums[status], row_counts[status]).alias(
                    f"mean_index_{status}"
                )
                for status in status_conditions
            ],
        )
    )


def find_quietest_open_hours(mart: DataFrame, places: DataFrame) -> DataFrame:
    """Find the open hours with the lowest and highest mean population per place and weekday, with their mean index.

    Ties are broken by the earliest hour. Places without known opening hours are excluded.
    """
    mean_index = (F.col("index_sum") / F.col("n_rows")).alias("mean_index")
    quietest, busiest = (
        F.min(F.struct(sign * F.col("mean_population"), "base_hour", mean_index))
        for sign in (1, -1)
    )
    return (
        _aggregate_by_schedule_slot(mart, places)
        .filter("is_open")
        .groupBy("place_id", "day_of_week")
        .agg(
            F.count("*").alias("n_open_hours"),
            quietest["base_hour"].alias("quietest_hour"),
            quietest["mean_index"].alias("quietest_index"),
            busiest["base_hour"].alias("busiest_hour"),
            busiest["mean_index"].alias("busiest_index"),
        )
    )


def _aggregate_by_schedule_slot(mart: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate the index per place, weekday and hour and add ``is_open``, for places with opening periods.

    Aggregating before the schedule join caps each place at 168 rows, regardless of history length.
    """
    days_since_sunday = F.pmod(
        F.array_position(F.lit(WEEKDAYS), F.col("day_of_week")), F.lit(7)
    ).cast("int")
    is_open = (
        F.getbit(
            F.get("open_hours", days_since_sunday),
            F.pmod("base_hour", F.lit(24)).cast("int"),
        )
        == 1
    )
    return (
        filter_scored_hours(mart)
        .groupBy("place_id", "day_of_week", "base_hour")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("popularity_index").alias("index_sum"),
            F.avg("population_nearby").alias("mean_population"),
        )
        .join(build_weekly_schedules(places), "place_id")
        .withColumn("is_open", is_open)
    )
