"""Weekly refresh of the place master table. Only stale places are fetched, to limit API costs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.collection.collector import RunConfig
from footfall.collection.planning import Endpoints, find_due_details
from footfall.sources import tables
from footfall.sources.transport import Transport
from footfall.sources.warehouse import Warehouse
from footfall.staging.places import parse_places, upsert_places


def refresh_details(
    warehouse: Warehouse,
    previous_calls: DataFrame,
    run_time: datetime,
    transport: Transport,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Fetch details for stale places, log and archive the responses, and upsert them into the master table.

    Returns each stale place with its call's ``outcome`` and its ``updated_at`` after the refresh.
    A place whose call failed keeps its existing data and remains due for a refresh.
    """
    due_places = find_due_details(
        warehouse.table(tables.PLACES).read(), previous_calls, run_time
    )
    fetched = RunConfig(warehouse, run_time, transport, endpoints).collect(due_places)
    place_master = upsert_places(
        warehouse, parse_places(fetched.filter(F.col("outcome") == "ok"))
    )
    outcomes = due_places.join(fetched, "name").select(
        F.col("name").alias("place_id"), "last_refreshed", "outcome"
    )
    return outcomes.join(place_master.select("place_id", "updated_at"), "place_id")
