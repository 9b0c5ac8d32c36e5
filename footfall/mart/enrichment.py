"""Enrich place day rows with calendar, weather, event and transit context.

Each function reduces its feed to one row per join key before left-joining it, so no index rows are
added or dropped. A place matches on every valid point in its master rows; null ids never match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.functions.payload import evaluate_once
from footfall.functions.text import join_distinct_names
from footfall.mart.nearby import RADIUS_M
from footfall.operators.day_rows import (
    DAY_KEYS,
    split_spans_by_date,
    aggregate_to_day_rows,
    per_hour,
    sum_day_rows,
    with_dictionary_encoding,
)
from footfall.operators.picking import max_row_per_key
from footfall.operators.proximity import join_series_within_radius, join_within_radius
from footfall.staging.events import get_latest_events, build_event_spans
from footfall.staging.places import get_place_points

WEATHER_RADIUS_M = 5_000.0
WEATHER_MAX_AGE_HOURS = 3


class ContextFeeds(NamedTuple):
    """The feeds that populate the context columns of the index table."""

    holidays: DataFrame
    weather: DataFrame
    listings: DataFrame


def add_calendar(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, ``holiday_name`` and ``day_type`` to any rows that have a ``base_date``.

    The calendar is broadcast: with one row per date it cannot exceed 366 rows a year.
    """
    calendar = holidays.groupBy("base_date").agg(
        F.lit(True).alias("is_holiday"),
        join_distinct_names(F.collect_set("holiday_name")).alias("holiday_name"),
    )
    return (
        rows.join(F.broadcast(calendar), "base_date", "left")
        .fillna({"is_holiday": False})
        .withColumn("day_type", clock.day_type(F.col("base_date"), F.col("is_holiday")))
    )


def find_nearest_zones(
    places: DataFrame, readings: DataFrame, radius_m: float = WEATHER_RADIUS_M
) -> DataFrame:
    """Find each place's nearest weather zone within the radius, breaking ties by lowest ``zone_id``."""
    zone_points = readings.groupBy("geom.lng", "geom.lat").agg(
        F.min("zone_id").alias("zone_id")
    )
    nearest = F.min(F.struct("distance_m", "zone_id"))["zone_id"]
    return (
        join_within_radius(get_place_points(places), zone_points, radius_m)
        .groupBy("place_id")
        .agg(nearest.alias("zone_id"))
    )


def build_weather_days(
    readings: DataFrame,
    max_age_hours: int = WEATHER_MAX_AGE_HOURS,
    zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Build day rows per weather zone with the latest unexpired reading as of the start of each hour.

    Only the last reading before each full hour can be the latest, and it is valid for a few hours.
    Each day therefore has only a few dozen candidates, so the as-of join needs no window over a zone.
    """
    observed_at = F.col("observed_at")
    valid_readings = readings.filter("weather IS NOT NULL").withColumn(
        "first", clock.ceil_hour_number(observed_at, zone)
    )
    spans = (
        max_row_per_key(
            valid_readings,
            ["zone_id", "first"],
            ["observed_at", "reading_id", "weather", "temperature_c"],
        )
        .withColumn("last", clock.floor_hour_number(observed_at, zone) + max_age_hours)
        .filter("first <= last")
    )
    latest = F.transform(
        F.expr("sequence(0, 23)"),
        lambda hour: F.array_max(_spans_covering_hour("offers", hour)),
    )
    return (
        split_spans_by_date(spans)
        .groupBy("zone_id", *DAY_KEYS)
        .agg(
            F.collect_list(
                F.struct("observed_at", "weather", "temperature_c", "first", "last")
            ).alias("offers")
        )
        .withColumn("reading", evaluate_once(latest))
        .select(
            "zone_id",
            *DAY_KEYS,
            "reading.observed_at",
            "reading.weather",
            "reading.temperature_c",
        )
    )


def add_weather(
    days: DataFrame,
    places: DataFrame,
    readings: DataFrame,
    radius_m: float = WEATHER_RADIUS_M,
    max_age_hours: int = WEATHER_MAX_AGE_HOURS,
    zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Add the nearest ``zone_id`` and its hourly ``observed_at``, ``weather`` and ``temperature_c``."""
    with_zone = days.join(
        find_nearest_zones(places, readings, radius_m), "place_id", "left"
    )
    return with_zone.join(
        build_weather_days(readings, max_age_hours, zone),
        ["zone_id", *DAY_KEYS],
        "left",
    )


def add_events(
    days: DataFrame, places: DataFrame, spans: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Add the count (``n_events``) and names (``event_name``) of the nearby event spans covering each hour.

    Events are pre-aggregated per venue and day, so even a busy venue joins to each place with one row
    per day. Only the names needed for the output are collected into arrays.
    """

    def join_event_names(n_events: Column, hour: Column) -> Column:
        return F.when(
            n_events > 0,
            join_distinct_names(_spans_covering_hour("named", hour)["event_name"]),
        )

    venue_days = (
        split_spans_by_date(spans)
        .groupBy("lng", "lat", *DAY_KEYS)
        .agg(
            per_hour("count_if({hour} BETWEEN first AND last)").alias("n_events"),
            F.collect_set(
                F.when(
                    F.isnotnull("event_name"), F.struct("event_name", "first", "last")
                )
            ).alias("named"),
        )
    )
    nearby_events = (
        _join_places_in_range(places, venue_days, radius_m)
        .groupBy("place_id", *DAY_KEYS)
        .agg(
            per_hour("sum(n_events[{hour}])").alias("n_events"),
            F.flatten(F.collect_set("named")).alias("named"),
        )
        .withColumn("event_name", F.transform("n_events", join_event_names))
        .drop("named")
    )
    return days.join(nearby_events, ["place_id", *DAY_KEYS], "left").withColumn(
        "n_events", _coalesce_to_zeros("n_events")
    )


def deduplicate_ridership(ridership: DataFrame) -> DataFrame:
    """Drop duplicate rows and add ``riders`` as boardings plus alightings, treating null counts as zero."""
    return ridership.distinct().withColumn(
        "riders", F.zeroifnull("boardings") + F.zeroifnull("alightings")
    )


def add_transit(
    days: DataFrame, places: DataFrame, ridership: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Add hourly ``riders`` at nearby station entrances (null if there are none) and ``n_stations``."""
    entrances = aggregate_to_day_rows(
        deduplicate_ridership(ridership).select("*", "geom.*"),
        ["station_id", "lng", "lat"],
        "riders",
    )
    stations = sum_day_rows(
        _join_places_in_range(places, entrances, radius_m),
        ["place_id", "station_id"],
        "riders",
    )
    nearby_riders = sum_day_rows(
        stations, ["place_id"], "riders", count_as="n_stations"
    )
    return days.join(nearby_riders, ["place_id", *DAY_KEYS], "left").withColumn(
        "n_stations", _coalesce_to_zeros("n_stations")
    )


def add_context(
    days: DataFrame, places: DataFrame, population: DataFrame, context: ContextFeeds
) -> DataFrame:
    """Add the index table's context: weather, calendar and the events within the date range of ``population``.

    Weather is looked up on the join keys alone, so the wide day rows are shuffled only once for all joins.
    """
    spans = build_event_spans(get_latest_events(context.listings), population)
    join_keys = ["place_id", *DAY_KEYS]
    weather = add_weather(
        days.select(*join_keys).distinct(), places, context.weather
    ).drop("zone_id")
    with_weather = with_dictionary_encoding(
        weather, lambda encoded: days.join(encoded, join_keys, "left")
    )
    return add_calendar(add_events(with_weather, places, spans), context.holidays)


def _join_places_in_range(
    places: DataFrame, point_rows: DataFrame, radius_m: float
) -> DataFrame:
    """Join each row to every ``place_id`` in range, once per place even if several of its points match."""
    in_range = join_series_within_radius(get_place_points(places), point_rows, radius_m)
    return in_range.select("place_id", *point_rows.columns).distinct()


def _spans_covering_hour(spans_column: str, hour: Column) -> Column:
    return F.filter(
        spans_column, lambda span: hour.between(span["first"], span["last"])
    )


def _coalesce_to_zeros(counts_column: str) -> Column:
    return F.coalesce(counts_column, per_hour("0L"))
