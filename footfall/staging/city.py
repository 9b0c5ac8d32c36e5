"""Stage the combined city payload, which reports an area's weather, events, traffic and commerce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from footfall.collection.calls import CITY_DATA, get_distinct_payloads
from footfall.functions.clock import parse_instant
from footfall.functions.payload import evaluate_once, parse_paths
from footfall.functions.text import parse_number

# For each array in the payload, maps staged column names to the source fields of its elements.
SECTIONS = {
    "weather": {
        "label": "condition",
        "start_time": "observed_at",
        "measure": "temperature_c",
    },
    "events": {"label": "name", "start_time": "start_time", "end_time": "end_time"},
    "traffic": {"label": "road", "start_time": "observed_at", "measure": "speed_kmh"},
    "commerce": {
        "label": "category",
        "start_time": "observed_at",
        "measure": "payment_count",
    },
}


def stage_city_context(calls: DataFrame) -> DataFrame:
    """Return one row per section element of the successful city calls. Unparseable values become null."""
    return explode_sections(get_distinct_payloads(calls, CITY_DATA))


def extract_area_id() -> Column:
    """Extract ``area_id`` from the city payload in the ``body`` column."""
    return parse_paths(F.col("body"), {"area_id": StringType()})["area_id"]


def explode_sections(city_payloads: DataFrame) -> DataFrame:
    """Explode city payloads into staged rows. The input must contain only successful, deduplicated calls."""

    def map_column(name: str) -> Column:
        sources = {
            section: fields[name]
            for section, fields in SECTIONS.items()
            if name in fields
        }
        return F.coalesce(
            *[
                F.when(F.col("section") == s, F.col("fields")[field])
                for s, field in sources.items()
            ]
        )

    city = parse_paths(
        F.col("body"),
        {"area_id": StringType(), **dict.fromkeys(SECTIONS, ArrayType(StringType()))},
    )
    section_structs = [
        F.struct(F.lit(s).alias("section"), F.col("city")[s].alias("elements"))
        for s in SECTIONS
    ]
    element_types = {
        field: StringType() for fields in SECTIONS.values() for field in fields.values()
    }
    return (
        city_payloads.select("response_id", evaluate_once(city).alias("city"))
        .select("response_id", "city.area_id", F.inline(F.array(*section_structs)))
        .select(
            "response_id",
            "area_id",
            "section",
            F.posexplode("elements").alias("position", "element"),
        )
        .withColumn(
            "fields", evaluate_once(parse_paths(F.col("element"), element_types))
        )
        .select(
            "response_id",
            "section",
            "position",
            "area_id",
            map_column("label").alias("label"),
            parse_instant(map_column("start_time")).alias("start_time"),
            parse_instant(map_column("end_time")).alias("end_time"),
            parse_number(map_column("measure")).alias("measure"),
        )
    )
