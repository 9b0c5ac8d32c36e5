"""Maintain the event dimension from the daily listings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.functions.clock import LOCAL_ZONE, floor_hour_number, ceil_hour_number
from footfall.operators.picking import max_row_per_key
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse


def get_latest_events(
    listings: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return one row per event from its latest listing, optionally merged with the ``existing`` dimension.

    The result does not depend on the order of the listings or how they are split into loads. An event
    is ``usable`` if it has valid coordinates and ends after it starts.
    """
    versions = listings.select(
        "event_id",
        "listing_id",
        "event_name",
        "geom.lng",
        "geom.lat",
        "start_time",
        "end_time",
        F.col("listed_at").alias("created_at"),
        F.col("listed_at").alias("updated_at"),
    )
    if existing is not None:
        versions = versions.unionByName(existing.drop("usable"))
    order_cols = [
        "updated_at",
        "listing_id",
        "event_name",
        "lng",
        "lat",
        "start_time",
        "end_time",
    ]
    latest = max_row_per_key(
        versions, ["event_id"], order_cols, F.min("created_at").alias("created_at")
    )
    is_usable = geo.is_valid_coordinate() & (F.col("end_time") > F.col("start_time"))
    return latest.select(
        *versions.columns, F.coalesce(is_usable, F.lit(False)).alias("usable")
    )


def upsert_events(warehouse: Warehouse, listings: DataFrame) -> None:
    """Insert new events into the stored dimension and update existing ones."""
    dimension = warehouse.table(tables.EVENTS)
    dimension.replace(get_latest_events(listings, dimension.read()))


def build_event_spans(
    events: DataFrame, period: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return usable events with the ``first`` and ``last`` local hour number that they overlap.

    Spans are clipped to the ``base_date`` range of ``period``, so exploding an event into days stays
    cheap even if its listed duration is centuries.
    """
    epoch_day = F.unix_date("base_date").cast("long")
    bounds = period.agg(
        F.struct(
            (F.min(epoch_day) * 24).alias("first"),
            (F.max(epoch_day) * 24 + 23).alias("last"),
        )
    ).scalar()
    first_hour = F.greatest(
        floor_hour_number(F.col("start_time"), zone), "observed.first"
    )
    last_hour = F.least(ceil_hour_number(F.col("end_time"), zone) - 1, "observed.last")
    return (
        events.filter("usable")
        .withColumn("observed", bounds)
        .withColumns({"first": first_hour, "last": last_hour})
        .filter("observed.first IS NOT NULL AND first <= last")
        .select("event_id", "event_name", "lng", "lat", "first", "last")
    )
