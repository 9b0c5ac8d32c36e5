"""Plan nearby searches for areas with too few places in the master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.collection.planning import Endpoints
from footfall.operators.proximity import join_within_radius
from footfall.staging.places import get_place_points
from footfall.staging.population import get_area_centres

# Place types requested by a nearby search.
DEFAULT_PLACE_TYPES = ("restaurant", "cafe", "store")


def plan_nearby_searches(
    places: DataFrame,
    areas: DataFrame,
    radius_m: float,
    min_places: int,
    place_types: Sequence[str] = DEFAULT_PLACE_TYPES,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Build one request per area that has coordinates and fewer than ``min_places`` places within the radius."""
    centres = get_area_centres(areas)
    places_by_area = join_within_radius(
        get_place_points(places), centres, radius_m
    ).groupBy("area_id")
    centre = F.struct(F.col("lat").alias("latitude"), F.col("lng").alias("longitude"))
    circle = F.struct(centre.alias("center"), F.lit(float(radius_m)).alias("radius"))
    request_body = F.struct(
        F.lit(list(place_types)).alias("includedTypes"),
        F.struct(circle.alias("circle")).alias("locationRestriction"),
        F.lit(endpoints.language_code).alias("languageCode"),
        F.lit(endpoints.region_code).alias("regionCode"),
    )
    return (
        centres.join(
            places_by_area.agg(F.count_distinct("place_id").alias("n_places")),
            "area_id",
            "left",
        )
        .fillna({"n_places": 0})
        .filter(F.col("n_places") < min_places)
        .select(
            "area_id",
            "n_places",
            F.lit("POST").alias("method"),
            F.lit(endpoints.nearby_url).alias("url"),
            F.to_json(request_body).alias("body"),
            F.lit(endpoints.search_mask()).alias("field_mask"),
        )
    )
