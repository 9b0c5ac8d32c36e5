"""Views over the input tables, shared by multiple plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.mart.enrichment import ContextFeeds, add_context
from footfall.mart.nearby import nearby_days
from footfall.mart.popularity import build_index_rows, score
from footfall.session import stored_step
from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.sources.warehouse import Warehouse
from footfall.staging.events import get_latest_events, build_event_spans
from footfall.staging.public_feed import read_csv_lines


def load_nearby_days(inputs: Inputs) -> DataFrame:
    """Return the nearby population as daily rows for each place."""
    return nearby_days(inputs.places, inputs.population)


def load_index(inputs: Inputs, warehouse: str | None = None) -> DataFrame:
    """Read the crowding index from the ``warehouse`` folder if given, otherwise compute it from the inputs."""
    if warehouse:
        return Warehouse(inputs.spark, warehouse).read(tables.POPULARITY.name)
    # Materialize the daily rows: scoring reads them twice, and a downstream filter would stop Spark reusing that work.
    return build_index_rows(
        score(stored_step(nearby_days)(inputs.places, inputs.population))
    )


def load_calls(inputs: Inputs, warehouse: str | None = None) -> DataFrame:
    """Read the collectors' call log from the ``warehouse`` folder if given, otherwise from the input table."""
    return (
        Warehouse(inputs.spark, warehouse).table(tables.RECORDED_CALLS).read()
        if warehouse
        else inputs.calls
    )


def load_csv_lines(
    inputs: Inputs, folder: str | None, encoding: str | None
) -> DataFrame:
    """Read the public feed's CSV lines from ``folder`` if given, otherwise from the input table."""
    return (
        read_csv_lines(inputs.spark, folder, encoding) if folder else inputs.csv_lines
    )


def load_context_feeds(inputs: Inputs) -> ContextFeeds:
    """Return the holidays, weather readings and event listings."""
    return ContextFeeds(inputs.holidays, inputs.weather, inputs.listings)


def load_event_spans(inputs: Inputs) -> DataFrame:
    """Return the hours each event covers, clipped to the range of the population history."""
    return build_event_spans(get_latest_events(inputs.listings), inputs.population)


def load_enriched_scores(inputs: Inputs) -> DataFrame:
    """Return scored daily rows enriched with calendar, weather and event data."""
    return add_context(
        score(load_nearby_days(inputs)),
        inputs.places,
        inputs.population,
        load_context_feeds(inputs),
    )
