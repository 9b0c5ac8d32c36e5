"""Parse place payloads, maintain the place master table, and derive the views of it that other jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from footfall.collection.calls import (
    FEED_LABELS,
    PLACE_DETAILS,
    PLACE_SEARCH,
    get_distinct_payloads,
)
from footfall.functions import geo
from footfall.functions.measures import nan_to_null
from footfall.functions.payload import (
    get_nested_field,
    evaluate_once,
    parse_array_elements,
    parse_paths,
)
from footfall.operators.joins import union_all
from footfall.operators.picking import max_row_per_key
from footfall.sources import tables
from footfall.sources.warehouse import BatchId, Warehouse

# Maps each staged column to its path in a place payload and its type. An object read as a string
# is kept as raw JSON.
PLACE_FIELDS = {
    "place_id": ("id", StringType()),
    "display_name": ("displayName.text", StringType()),
    "formatted_address": ("formattedAddress", StringType()),
    "lat": ("location.latitude", DoubleType()),
    "lng": ("location.longitude", DoubleType()),
    "types": ("types", ArrayType(StringType())),
    "rating": ("rating", DoubleType()),
    "user_rating_count": ("userRatingCount", LongType()),
    "business_status": ("businessStatus", StringType()),
    "regular_opening_hours": ("regularOpeningHours", StringType()),
}

# Master columns that are merged independently, each taking its latest non-null value.
_INDEPENDENT_FIELDS = (
    "place_resource_name",
    "display_name",
    "formatted_address",
    "types",
    "rating",
    "user_rating_count",
    "regular_opening_hours",
    "business_status",
    "source",
)

# A master row's point: geom takes precedence, with lng and lat as the fallback.
_GEOM_FALLBACK_EXPR = "coalesce(geom, struct(lng, lat))"


def stage_places(calls: DataFrame) -> DataFrame:
    """Parse places from the successful search and details calls, deduplicating redelivered calls."""
    return parse_places(get_distinct_payloads(calls, PLACE_SEARCH, PLACE_DETAILS))


def parse_places(place_payloads: DataFrame) -> DataFrame:
    """Return one typed row per place with an id in each search or details payload. Missing fields are null."""
    body = F.col("body")
    hits = F.when(
        F.col("source") == PLACE_SEARCH, parse_array_elements(body, "places")
    ).otherwise(F.array(body))
    fields = [
        get_nested_field(F.col("place"), path).alias(name)
        for name, (path, _) in PLACE_FIELDS.items()
    ]
    return (
        place_payloads.select(
            "response_id",
            "collected_at",
            "source",
            F.posexplode(hits).alias("position", "hit"),
        )
        .withColumn(
            "place",
            evaluate_once(parse_paths(F.col("hit"), dict(PLACE_FIELDS.values()))),
        )
        .select("response_id", "position", "collected_at", *fields, "source")
        .dropna(subset="place_id")
        .replace(FEED_LABELS, subset="source")
    )


def merge_places(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one master row per place id, with the latest non-null value of each field.

    A call with a narrow field mask therefore never nulls out values from a wider one. Coordinates are
    updated only as a valid pair and never override a valid stored ``geom``. Timestamp ties are broken
    by the greatest value (for points, the greatest latitude), so merging the same rows again is
    idempotent.
    """

    def latest_non_null(value: Column) -> Column:
        return F.max(
            F.when(value.isNotNull(), F.struct("updated_at", value.alias("value")))
        )["value"]

    versions = union_all([stored, to_master_rows(staged)]).dropna(subset="place_id")
    merged = (
        versions.withColumn("rating", nan_to_null("rating"))
        .groupBy("place_id")
        .agg(
            *[latest_non_null(F.col(name)).alias(name) for name in _INDEPENDENT_FIELDS],
            latest_non_null(
                F.when(
                    geo.geom_sort_key().isNotNull(),
                    F.struct(geo.geom_sort_key(), "geom"),
                )
            )["geom"].alias("geom"),
            latest_non_null(
                F.when(geo.is_valid_coordinate(), F.struct("lat", "lng"))
            ).alias("position"),
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    return merged.select("*", "position.*").select(*stored.columns)


def build_master_from_staged(staged: DataFrame) -> DataFrame:
    """Build the master from staged rows only. Timestamp ties are broken in favor of the last value to arrive."""

    def latest_non_null(value: Column) -> Column:
        return F.max_by(
            value,
            F.when(
                value.isNotNull(), F.struct("collected_at", "response_id", "position")
            ),
        )

    merged = (
        to_master_rows(staged)
        .groupBy("place_id")
        .agg(
            *[latest_non_null(F.col(name)).alias(name) for name in _INDEPENDENT_FIELDS],
            latest_non_null(geo.valid_point()).alias("geom"),
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    return merged.select("*", "geom.*")


def to_master_rows(staged: DataFrame) -> DataFrame:
    """Add the master's resource name and audit timestamp columns to staged rows."""
    collected_at = F.col("collected_at")
    resource_name = F.concat(F.lit("places/"), "place_id")
    return staged.withColumns(
        {
            "place_resource_name": resource_name,
            "created_at": collected_at,
            "updated_at": collected_at,
        }
    )


def upsert_places(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert staged places into the stored master, and quarantine master rows without an id.

    Returns the stored master with each place's ``action``: ``inserted``, ``kept`` or ``merged``.
    """
    master = warehouse.table(tables.PLACES)
    existing = master.read()
    _quarantine_rows_without_id(warehouse)
    master.replace(fill_geom(merge_places(existing, staged)))

    tagged_ids = existing.selectExpr("place_id", "'kept' AS alone"), staged.selectExpr(
        "place_id", "'inserted' AS alone"
    )
    action = F.when(F.min("alone") == F.max("alone"), F.min("alone")).otherwise(
        "merged"
    )
    return master.read().join(
        union_all(tagged_ids).groupBy("place_id").agg(action.alias("action")),
        "place_id",
    )


def rebuild_master(warehouse: Warehouse) -> None:
    """Rebuild the master from its initial snapshot and all staged places, and quarantine rows without an id.

    A merged row has no per-field timestamps. Starting from the original rows ensures that a
    late-arriving call gives the same result as if it had arrived on time.
    """
    master = warehouse.table(tables.PLACES)
    original = warehouse.table(tables.ORIGINAL_PLACES)
    original.append(master.read(), load_id="first-found")
    staged = warehouse.table(tables.STAGED_PLACES).read()
    known_ids = (
        original.read().select("place_id").union(staged.select("place_id")).distinct()
    )
    _quarantine_rows_without_id(warehouse)
    master.replace(
        merge_places(
            original.read().union(
                master.read().join(known_ids, "place_id", "left_anti")
            ),
            staged,
        )
    )


def _quarantine_rows_without_id(warehouse: Warehouse) -> None:
    master = warehouse.table(tables.PLACES)
    rejected = (
        master.read()
        .filter(F.col("place_id").isNull())
        .withColumn("reason", F.lit("no_place_id"))
    )
    warehouse.table(tables.REJECTED_PLACES).append(
        rejected, BatchId(master.spec.name, master.version())
    )


def fill_geom(places: DataFrame) -> DataFrame:
    """Fill a null ``geom`` from the row's coordinates if they are valid, and flag those rows as ``filled``."""
    fallback_point = geo.valid_point()
    is_filled = F.col("geom").isNull() & fallback_point.isNotNull()
    return places.withColumns(
        {"filled": is_filled, "geom": F.coalesce("geom", fallback_point)}
    )


def backfill_geom(warehouse: Warehouse) -> DataFrame:
    """Backfill null ``geom`` values in the stored master and return it with the ``filled`` flag.

    The write is skipped if there is nothing to fill.
    """
    master = warehouse.table(tables.PLACES)
    updated = fill_geom(master.read())
    if updated.filter("filled").isEmpty():
        return master.read().withColumn("filled", F.lit(False))
    master.replace(updated)
    return master.read_with_bookkeeping()


def has_valid_point() -> Column:
    """Return a non-null boolean column indicating whether a master row's point is valid."""
    return geo.is_valid_coordinate(
        f"{_GEOM_FALLBACK_EXPR}.lng", f"{_GEOM_FALLBACK_EXPR}.lat"
    ).eqNullSafe(True)


def with_point_coordinates(places: DataFrame) -> DataFrame:
    """Overwrite ``lng`` and ``lat`` with the coordinates of ``geom`` where it is not null."""
    return places.withColumns(
        {name: F.expr(f"{_GEOM_FALLBACK_EXPR}.{name}") for name in ("lng", "lat")}
    )


def filter_located_places(places: DataFrame) -> DataFrame:
    """Return the master rows that have an id and a valid point, with ``lng`` and ``lat`` set to that point."""
    return with_point_coordinates(places).filter(
        F.col("place_id").isNotNull() & geo.is_valid_coordinate()
    )


def get_place_points(places: DataFrame) -> DataFrame:
    """Return the distinct valid points of each place."""
    return filter_located_places(places).select("place_id", "lng", "lat").distinct()


def get_latest_locations(places: DataFrame, attribute: str) -> DataFrame:
    """Return the coordinates and ``attribute`` column from each place's latest row with a valid point."""
    latest = max_row_per_key(
        filter_located_places(places),
        ["place_id"],
        ["updated_at", "lat", "lng", attribute],
    )
    return latest.drop("updated_at")


def get_place_types(places: DataFrame) -> DataFrame:
    """Return each place's distinct types across all its rows, as ``place_type``."""
    return (
        places.select("place_id", F.explode("types").alias("place_type"))
        .dropna()
        .distinct()
    )


def get_place_ratings(places: DataFrame) -> DataFrame:
    """Return each place's maximum ``rating`` and ``user_rating_count`` across all its rows."""
    aggregations = F.max(nan_to_null("rating")).alias("rating"), F.max(
        "user_rating_count"
    ).alias("user_rating_count")
    return places.dropna(subset="place_id").groupBy("place_id").agg(*aggregations)
