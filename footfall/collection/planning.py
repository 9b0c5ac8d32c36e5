"""Plan API calls: list the targets, find those due for a refresh, and build their requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.collection.calls import (
    AREA_POPULATION,
    CITY_DATA,
    PLACE_DETAILS,
    PLACE_SEARCH,
    filter_ok_calls,
)
from footfall.functions.clock import timestamp_literal
from footfall.functions.text import quote_path

# Field sets that can be requested from the place service. Billing depends on the fields requested.
FIELD_SETS = {
    "minimal": "id,formattedAddress,location,types",
    "dashboard": "id,displayName,formattedAddress,location,types",
    "standard": "id,displayName,formattedAddress,location,types,rating,userRatingCount",
    "trade-area": (
        "id,displayName,formattedAddress,location,types,rating,userRatingCount,regularOpeningHours,businessStatus"
    ),
}
DETAILS_FIELD_MASK = FIELD_SETS["trade-area"]

# Cache TTL for place responses: the data changes slowly and each call is billed.
PLACE_MAX_AGE = timedelta(days=7)


@dataclass(frozen=True)
class Endpoints:
    """Service URLs and request parameters. An id or name is appended to URLs that end in a slash."""

    search_url: str = "https://places.example/v1/places:searchText"
    nearby_url: str = "https://places.example/v1/places:searchNearby"
    details_url: str = "https://places.example/v1/places/"
    population_url: str = "http://city.example/{KEY}/json/citydata_ppltn/1/5/"
    city_url: str = "http://city.example/{KEY}/json/citydata/1/5/"
    language_code: str = "ko"
    region_code: str = "KR"
    search_fields: str = "standard"

    def search_mask(self) -> str:
        """Return the field mask for search requests, with each field prefixed by ``places.``."""
        if self.search_fields not in FIELD_SETS:
            raise ValueError(
                f"The search fields must be one of {', '.join(FIELD_SETS)}."
            )
        return ",".join(
            f"places.{name}" for name in FIELD_SETS[self.search_fields].split(",")
        )


def targets(manifests: DataFrame) -> DataFrame:
    """Explode manifests into work items, numbered per manifest with place searches first. Keeps duplicates."""

    def non_null_entries(column: str) -> Column:
        return F.coalesce(F.array_compact(column), F.array())

    searches = non_null_entries("google_place_queries")
    areas = non_null_entries("seoul_realtime_areas")
    exploded = manifests.select(
        "manifest_id",
        F.size(searches).alias("n_searches"),
        F.concat(searches, areas).alias("names"),
    ).select(
        "manifest_id", "n_searches", F.posexplode("names").alias("ordinal", "name")
    )
    source = F.when(F.col("ordinal") < F.col("n_searches"), PLACE_SEARCH).otherwise(
        AREA_POPULATION
    )
    return exploded.select("manifest_id", "ordinal", source.alias("source"), "name")


def plan_city_targets(manifests: DataFrame) -> DataFrame:
    """Return one combined city service work item per listed area, numbered per manifest. Keeps duplicates."""
    areas = F.posexplode(F.array_compact("seoul_realtime_areas")).alias(
        "ordinal", "name"
    )
    exploded = manifests.select("manifest_id", areas)
    return exploded.select(
        "manifest_id", "ordinal", F.lit(CITY_DATA).alias("source"), "name"
    )


def drop_cached_searches(work: DataFrame, cached: DataFrame) -> DataFrame:
    """Drop searches whose ``name`` is in ``cached`` and deduplicate the remaining searches, keeping the first."""
    is_search = F.col("source") == PLACE_SEARCH
    first_occurrence = F.min(F.struct("manifest_id", "ordinal")).alias("first")
    searches = (
        work.filter(is_search)
        .groupBy("source", "name")
        .agg(first_occurrence)
        .join(cached, "name", "left_anti")
    )
    return work.filter(~is_search).unionByName(
        searches.select("first.*", "source", "name")
    )


def with_requests(work: DataFrame, endpoints: Endpoints = Endpoints()) -> DataFrame:
    """Add ``method``, ``url``, ``body`` and ``field_mask`` columns derived from ``source`` and ``name``.

    Planned requests never contain a service key; the transport injects it.
    """
    name = F.col("name")
    is_search = F.col("source") == PLACE_SEARCH
    is_details = F.col("source") == PLACE_DETAILS
    search_body = F.struct(
        name.alias("textQuery"),
        F.lit(endpoints.language_code).alias("languageCode"),
        F.lit(endpoints.region_code).alias("regionCode"),
    )
    url = (
        F.when(is_search, endpoints.search_url)
        .when(is_details, F.concat(F.lit(endpoints.details_url), name))
        .when(
            F.col("source") == CITY_DATA,
            F.concat(F.lit(endpoints.city_url), quote_path(name)),
        )
        .otherwise(F.concat(F.lit(endpoints.population_url), quote_path(name)))
    )
    return work.withColumns(
        {
            "method": F.when(is_search, "POST").otherwise("GET"),
            "url": url,
            "body": F.when(is_search, F.to_json(search_body)),
            "field_mask": F.when(is_search, endpoints.search_mask()).when(
                is_details, DETAILS_FIELD_MASK
            ),
        }
    )


def get_last_successes(
    calls: DataFrame, keys: Sequence[str], now: datetime, *sources: str
) -> DataFrame:
    """Return the time of the latest successful call per key, up to ``now``, as ``last_success``."""
    successes = filter_ok_calls(
        calls.filter(F.col("collected_at") <= timestamp_literal(now)), *sources
    )
    return successes.groupBy(*keys).agg(F.max("collected_at").alias("last_success"))


def find_due_searches(
    manifests: DataFrame,
    calls: DataFrame,
    now: datetime,
    max_age: timedelta = PLACE_MAX_AGE,
) -> DataFrame:
    """Return the manifests' place searches with no successful call by any collector within ``max_age``."""
    queries = (
        manifests.select(
            F.explode(F.array_distinct("google_place_queries")).alias("name")
        )
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("n_manifests"))
    )
    return (
        queries.join(
            get_last_successes(calls, ["name"], now, PLACE_SEARCH), "name", "left"
        )
        .filter(_is_due("last_success", now - max_age))
        .select(F.col("name").alias("query"), "last_success", "n_manifests")
    )


def find_due_details(
    places: DataFrame,
    calls: DataFrame,
    now: datetime,
    max_age: timedelta = PLACE_MAX_AGE,
) -> DataFrame:
    """Return work items for stored places that were neither updated nor successfully fetched within ``max_age``."""
    last_updated = F.max(
        F.when(F.col("updated_at") <= timestamp_literal(now), F.col("updated_at"))
    )
    stored = (
        places.dropna(subset="place_id")
        .groupBy(F.col("place_id").alias("name"))
        .agg(last_updated.alias("updated_at"))
    )
    return (
        stored.join(
            get_last_successes(calls, ["name"], now, PLACE_DETAILS), "name", "left"
        )
        .withColumn("last_refreshed", F.greatest("updated_at", "last_success"))
        .filter(_is_due("last_refreshed", now - max_age))
        .select(F.lit(PLACE_DETAILS).alias("source"), "name", "last_refreshed")
    )


def _is_due(timestamp_col: str, cutoff: datetime) -> Column:
    return F.col(timestamp_col).isNull() | (
        F.col(timestamp_col) <= timestamp_literal(cutoff)
    )
