"""Parse the real-time population feed into typed snapshots and upsert them into the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from footfall.collection.calls import (
    AREA_POPULATION,
    FEED_LABELS,
    filter_answered_calls,
    deduplicate_deliveries,
)
from footfall.collection.raw import new_calls
from footfall.functions import geo
from footfall.functions.clock import (
    LOCAL_ZONE,
    split_hour_number,
    floor_hour_number,
    parse_instant,
)
from footfall.functions.payload import (
    get_nested_field,
    evaluate_once,
    parse_array_elements,
    parse_paths,
)
from footfall.functions.text import parse_count
from footfall.operators.joins import broadcast_if_small
from footfall.operators.picking import max_row_per_key
from footfall.session import materialize, run_concurrently
from footfall.sources import tables
from footfall.sources.schemas import COUNT_COLUMNS
from footfall.sources.warehouse import Warehouse

RECORD_FIELDS = (
    "area_id",
    "area_name",
    "base_time",
    "congestion_level",
    "congestion_message",
    *COUNT_COLUMNS,
)

# Sorts an area's snapshots from oldest to newest, so that a revision comes after the original.
ARRIVAL_ORDER = ("base_time", "collected_at", "response_id", "position")

# The sort order of fact rows within an hour, and the fact table's deduplication key.
LOAD_ORDER = ("base_time", "loaded_at", "population_total", "max_population")
FACT_KEY = ("area_id", "source", "base_date", "base_hour")


@dataclass(frozen=True)
class FeedLayout:
    """The JSON paths of a payload's records and their fields, and the time zone of the business hours.

    Paths use dot notation. A field missing from ``field_paths`` uses its own name as the path.
    """

    records_path: str = "rows"
    field_paths: Mapping[str, str] = field(default_factory=dict)
    zone: str = LOCAL_ZONE

    def path(self, name: str) -> str:
        """Return the path of a field within a record."""
        return self.field_paths.get(name, name)


def get_population_responses(calls: DataFrame) -> DataFrame:
    """Return the answered population calls, deduplicated. Bodies are validated later by :func:`parse_records`."""
    return deduplicate_deliveries(filter_answered_calls(calls, AREA_POPULATION))


def parse_records(responses: DataFrame, layout: FeedLayout = FeedLayout()) -> DataFrame:
    """Parse population responses into one row per record, with its raw JSON, typed fields and ``failed_columns``.

    An unparseable field becomes null and is listed in ``failed_columns``, so bad values never fail the
    job. A body that is not a complete JSON object yields no records.
    """
    raw_cols = {
        name: get_nested_field(F.col("fields"), layout.path(name))
        for name in RECORD_FIELDS
    }
    typed_cols = {
        **raw_cols,
        "area_name": F.trim(raw_cols["area_name"]),
        "congestion_level": F.lower(F.trim(raw_cols["congestion_level"])),
        **{name: parse_count(raw_cols[name]) for name in COUNT_COLUMNS},
    }
    is_invalid = {name: F.isnull(name) for name in ("area_id", "base_time")}
    is_invalid |= {
        name: raw_cols[name].isNotNull() & F.isnull(name) for name in COUNT_COLUMNS
    }
    failed_columns = F.array_compact(
        F.array(*[F.when(is_invalid[name], name) for name in sorted(is_invalid)])
    )

    records = F.posexplode(parse_array_elements(F.col("body"), layout.records_path))
    fields = parse_paths(
        F.col("record"), {layout.path(name): StringType() for name in RECORD_FIELDS}
    )
    return (
        responses.select(
            "response_id", "name", "collected_at", records.alias("position", "record")
        )
        .withColumn("fields", evaluate_once(fields))
        .withColumns(typed_cols)
        .withColumn("base_time", evaluate_once(parse_instant(F.col("base_time"))))
        .withColumn("failed_columns", failed_columns)
        .drop("fields")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records with at least one invalid field, in the quarantine table's schema."""
    columns = (
        "response_id",
        "position",
        "name",
        "collected_at",
        "failed_columns",
        "record",
    )
    return records.filter(F.size("failed_columns") > 0).select(*columns)


def get_valid_snapshots(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the records with a non-null ``area_id`` and ``base_time``, adding their local date and hour."""
    source = F.lit(FEED_LABELS[AREA_POPULATION]).alias("source")
    return (
        records.dropna(subset=["area_id", "base_time"])
        .select("response_id", "position", "collected_at", source, *RECORD_FIELDS)
        .withColumns(split_hour_number(floor_hour_number(F.col("base_time"), zone)))
    )


def parse_snapshots(calls: DataFrame, layout: FeedLayout = FeedLayout()) -> DataFrame:
    """Parse valid snapshots from the successful population calls, deduplicating redelivered calls.

    Deduplication runs after parsing, so that typed records are shuffled instead of whole response bodies.
    """
    return get_valid_snapshots(
        parse_records(filter_answered_calls(calls, AREA_POPULATION), layout),
        layout.zone,
    ).distinct()


def get_latest_snapshots(staged: DataFrame, *keys: str) -> DataFrame:
    """Return the latest snapshot per key. Population is a point-in-time measure, so snapshots are never summed."""
    other_cols = [
        name for name in staged.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    return max_row_per_key(staged, keys, [*ARRIVAL_ORDER, *other_cols])


def get_area_centres(areas: DataFrame) -> DataFrame:
    """Return the id and coordinates of the registered areas that have a valid centre."""
    return areas.filter(geo.is_valid_coordinate()).select("area_id", "lng", "lat")


def locate(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``lng`` and ``lat`` of each row's area. Both are null if the area has no valid centre."""
    return df.join(broadcast_if_small(get_area_centres(areas)), "area_id", "left")


def load_staging(
    warehouse: Warehouse,
    responses: DataFrame,
    areas: DataFrame,
    layout: FeedLayout = FeedLayout(),
    in_time_order: bool = False,
) -> DataFrame:
    """Stage the snapshots of deduplicated population responses with coordinates, and quarantine invalid records.

    Each table skips the calls it already contains. Parsing is the expensive step, so the records are
    materialized once and reused for both writes. Returns the snapshots of all the input responses.
    Set ``in_time_order`` if the input is roughly sorted by time, so an initial load can skip the shuffle.
    """
    staged_table = warehouse.table(tables.STAGED_POPULATION)
    rejected_table = warehouse.table(tables.REJECTED_RECORDS)
    rejected_json = F.when(F.size("failed_columns") > 0, F.col("record"))
    records = materialize(
        parse_records(responses, layout).withColumn("record", rejected_json),
        "population-records",
    )
    snapshots = locate(get_valid_snapshots(records, layout.zone), areas)
    run_concurrently(
        warehouse.spark,
        lambda: staged_table.append_unseen(snapshots, in_time_order),
        lambda: rejected_table.append_unseen(get_rejected_records(records)),
    )
    return snapshots


def merge_new_calls(
    warehouse: Warehouse,
    calls: DataFrame,
    areas: DataFrame,
    layout: FeedLayout = FeedLayout(),
) -> None:
    """Stage the population calls not yet merged, regardless of age, and upsert them into the fact table."""
    with new_calls(
        filter_answered_calls(calls, AREA_POPULATION),
        warehouse.table(tables.MERGED_POPULATION_CALLS),
    ) as unmerged:
        merge_into_fact(warehouse, load_staging(warehouse, unmerged, areas, layout))


def to_fact_rows(staged: DataFrame) -> DataFrame:
    """Convert snapshots with coordinates to the fact table's schema, using ``collected_at`` as ``loaded_at``."""
    geom = geo.valid_point().alias("geom")
    loaded_at = F.col("collected_at").alias("loaded_at")
    return staged.select(
        *RECORD_FIELDS, "source", "base_date", "base_hour", geom, loaded_at
    )


def merge_into_fact(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert snapshots with coordinates into the fact table, rewriting only the affected date partitions.

    For each area, source and hour in ``staged``, the latest of the staged and stored rows is kept.
    All other stored rows are unchanged. Merging the same snapshots again is idempotent.
    """
    fact_table = warehouse.table(tables.POPULATION)
    incoming = to_fact_rows(staged)
    partitions = fact_table.partitions_of(incoming)
    stored = fact_table.read_partitions(partitions)

    staged_keys = incoming.select(*FACT_KEY).distinct()
    candidates = stored.join(staged_keys, list(FACT_KEY), "left_semi").unionByName(
        incoming
    )
    other_cols = [
        name for name in stored.columns if name not in (*FACT_KEY, *LOAD_ORDER)
    ]
    with_sort_key = candidates.withColumn("point", geo.geom_sort_key())
    latest = max_row_per_key(
        with_sort_key, FACT_KEY, [*LOAD_ORDER, "point", *other_cols]
    ).drop("point")
    fact_table.replace_partitions(
        stored.join(staged_keys, list(FACT_KEY), "left_anti").unionByName(latest),
        partitions,
    )
