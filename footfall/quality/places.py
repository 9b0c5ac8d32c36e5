"""Data quality checks for the place master: coordinates, names and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.functions.text import tokenize_name
from footfall.operators.components import connected_components
from footfall.operators.joins import union_all
from footfall.operators.neighbours import build_neighbour_edges
from footfall.operators.similarity import best_jaccard_match
from footfall.staging.places import filter_located_places

# Name suffixes that are too common to be useful for matching: district, street, square, park and market.
STOP_TOKENS = ("지구", "거리", "광장", "공원", "시장")


@dataclass(frozen=True)
class BoundingBox:
    """A geographic region with inclusive bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


def check_coordinates(
    places: DataFrame, areas: DataFrame, bbox: BoundingBox | None = None
) -> DataFrame:
    """Return a ``verdict`` for each place and area row: ``missing``, ``out_of_range``, ``outside_box`` or ``ok``."""
    lat, lng = F.col("lat"), F.col("lng")
    verdict = F.when(lat.isNull() | lng.isNull(), "missing").when(
        ~geo.is_valid_coordinate(), "out_of_range"
    )
    if bbox is not None:
        verdict = verdict.when(
            ~(lat.between(bbox.south, bbox.north) & lng.between(bbox.west, bbox.east)),
            "outside_box",
        )
    entities = union_all(
        df.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            lat,
            lng,
        )
        for entity, df in (("place", places), ("area", areas))
    )
    return entities.withColumn("verdict", verdict.otherwise("ok"))


def match_area_names(
    places: DataFrame,
    areas: DataFrame,
    min_score: float = 0.3,
    stop_tokens: Sequence[str] = STOP_TOKENS,
) -> DataFrame:
    """Match each place name to the area name with the highest token Jaccard similarity, keeping unmatched names."""
    place_names = places.select("place_id", "display_name").dropna().distinct()
    place_names = place_names.withColumn(
        "tokens", tokenize_name(F.col("display_name"), stop_tokens)
    )
    area_tokens = tokenize_name(F.col("area_name"), stop_tokens).alias("tokens")
    matches = best_jaccard_match(
        place_names,
        areas.select(F.col("area_id").alias("candidate"), area_tokens),
        min_score,
    )
    matched_areas = matches.withColumnRenamed("candidate", "area_id").join(
        areas.select("area_id", "area_name"), "area_id"
    )
    return place_names.join(matched_areas, "tokens", "left").select(
        "place_id", "display_name", "area_id", "area_name", "score"
    )


def find_duplicate_groups(places: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Group place ids into connected components, linking rows with the same name within ``radius_m``.

    Names are compared ignoring case and spaces. Each id is returned with its group's smallest id as
    ``canonical_id``, and the ``group_size``.
    """
    normalized_name = F.replace(F.lower("display_name"), F.lit(" "), F.lit("")).alias(
        "name"
    )
    nodes = (
        filter_located_places(places)
        .select(F.col("place_id").alias("id"), normalized_name, "lng", "lat")
        .filter("name != ''")
    )
    members = connected_components(
        build_neighbour_edges(nodes, radius_m, same=["name"])
    ).toDF("place_id", "canonical_id")
    group_sizes = members.groupBy("canonical_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        places.select("place_id")
        .dropna()
        .distinct()
        .join(members, "place_id", "left")
        .withColumn("canonical_id", F.coalesce("canonical_id", "place_id"))
        .join(group_sizes, "canonical_id", "left")
        .select(
            "place_id",
            "canonical_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
