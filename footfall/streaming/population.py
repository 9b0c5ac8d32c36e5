"""Streaming jobs that maintain the hourly population, the population near each place and the live map."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.collection.calls import AREA_POPULATION, filter_answered_calls
from footfall.functions.clock import seconds_between, window_start
from footfall.functions.measures import population_count, percent_of
from footfall.mart.clean import compute_clean_nearby_days, get_latest_place_locations
from footfall.mart.nearby import PLACE_KEYS, RADIUS_M, nearby_days, explode_nearby_hours
from footfall.operators.day_rows import aggregate_to_day_rows, sum_day_rows
from footfall.operators.picking import max_row_per_key
from footfall.operators.proximity import join_within_radius
from footfall.session import (
    materialize,
    run_concurrently,
    stored_step,
    estimate_task_count,
)
from footfall.sources import tables
from footfall.sources.warehouse import TASK_ROWS, BatchId, Table, Warehouse
from footfall.staging import population as staging
from footfall.staging.hourly import AREA_HOUR_KEYS
from footfall.streaming.batches import for_each_batch

# Allowed lateness: how long after the end of its hour a snapshot may be collected and still be on time.
GRACE_PERIOD = timedelta(minutes=30)

# Number of hash partitions that the live map's places are distributed across.
NUM_MAP_BUCKETS = 16

# Population columns needed for the nearby sums. Spark cannot prune a stream's columns from inside a micro-batch.
NEARBY_COLUMNS = (
    "geom",
    "base_date",
    "base_hour",
    "population_total",
    "max_population",
)


def is_late(grace: timedelta = GRACE_PERIOD) -> Column:
    """Return whether a snapshot was collected more than ``grace`` after the end of its hour.

    Lateness is computed from the row rather than a watermark, so it doesn't depend on arrival order.
    """
    seconds_since_hour_start = seconds_between(
        window_start(F.col("base_time"), 3_600), F.col("collected_at")
    )
    return seconds_since_hour_start > (timedelta(hours=1) + grace).total_seconds()


def keep_hourly_current(
    calls: DataFrame, warehouse: Warehouse, grace: timedelta = GRACE_PERIOD
) -> DataStreamWriter:
    """Upsert the latest snapshot per area and hour, storing late ones separately for :func:`merge_late_snapshots`.

    Each micro-batch rewrites only the hour partitions that it has snapshots for.
    """
    hourly_table = warehouse.table(tables.LIVE_HOURLY)
    late_table = warehouse.table(tables.LATE_SNAPSHOTS)

    def process_batch(batch: DataFrame, load_id: BatchId) -> None:
        snapshots = materialize(staging.parse_snapshots(batch), "snapshots")
        run_concurrently(
            batch.sparkSession,
            lambda: _upsert_latest_snapshots(
                hourly_table, snapshots.filter(~is_late(grace)), load_id
            ),
            lambda: late_table.append_unseen(snapshots.filter(is_late(grace))),
        )

    return for_each_batch(calls, warehouse, "hourly-population", process_batch)


def merge_late_snapshots(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> None:
    """Merge the late snapshots collected on the given UTC dates into the hourly table. Idempotent."""
    _upsert_latest_snapshots(
        warehouse.table(tables.LIVE_HOURLY),
        warehouse.table(tables.LATE_SNAPSHOTS).read(start, end),
    )


def _upsert_latest_snapshots(
    hourly_table: Table, snapshots: DataFrame, load_id: BatchId | None = None
) -> None:
    hours = hourly_table.partitions_of(snapshots)
    latest = staging.get_latest_snapshots(
        hourly_table.read_partitions(hours).unionByName(snapshots), *AREA_HOUR_KEYS
    )
    hourly_table.replace_partitions(latest, hours, load_id)


def keep_nearby_current(
    population: DataFrame,
    warehouse: Warehouse,
    places: DataFrame,
    radius_m: float = RADIUS_M,
) -> DataStreamWriter:
    """Add each micro-batch to the stored population sums near each place, rewriting only the affected hours."""
    nearby_table = warehouse.table(tables.LIVE_NEARBY)

    def process_batch(batch: DataFrame, load_id: BatchId) -> None:
        hours = nearby_table.partitions_of(batch)
        stored = nearby_table.read_partitions(hours).withColumnRenamed(
            "population_500m", "population_nearby"
        )
        combined = aggregate_to_day_rows(
            stored, PLACE_KEYS, "population_nearby"
        ).unionByName(nearby_days(places, batch, radius_m))
        sums = materialize(
            sum_day_rows(combined, PLACE_KEYS, "population_nearby"), "nearby-sums"
        )
        # Shuffle the day rows, but size the tasks by the exploded hourly rows, which each task must sort into files.
        repartitioned = sums.repartitionByRange(
            estimate_task_count(explode_nearby_hours(sums), TASK_ROWS),
            "base_date",
            *PLACE_KEYS,
        )
        nearby_table.replace_partitions(
            explode_nearby_hours(repartitioned), hours, load_id, balanced=True
        )

    return for_each_batch(
        population.select(*NEARBY_COLUMNS),
        warehouse,
        "nearby-population",
        process_batch,
    )


@stored_step
def live_map_links(
    places: DataFrame, history: DataFrame, areas: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Return the static side of the live map join: place-area pairs in range, with the place's historical peak."""
    peaks = (
        compute_clean_nearby_days(places, history, areas, radius_m)
        .groupBy("place_id")
        .agg(F.max(F.array_max("population_nearby")).alias("peak_population"))
    )
    in_range = join_within_radius(
        get_latest_place_locations(places), staging.get_area_centres(areas), radius_m
    ).select("place_id", "area_id")
    return in_range.join(peaks, "place_id")


def keep_map_current(
    calls: DataFrame, warehouse: Warehouse, links: DataFrame
) -> DataStreamWriter:
    """Maintain each place's current population as a percentage of its peak, given :func:`live_map_links`.

    The streaming state holds one snapshot per area, which only a newer one can replace, so late and
    redelivered calls have no effect and no watermark is needed. Each micro-batch recomputes only the
    places near a changed area and rewrites only the partitions that contain them. The whole map is
    rebuilt when ``links`` differs from the links it was built with.
    """
    live_map = warehouse.table(tables.LIVE_MAP)
    areas_table = warehouse.table(tables.LIVE_AREAS)
    links_fingerprint = {
        "links": links.agg(F.bit_xor(F.xxhash64(*links.columns))).first()[0]
    }
    snapshots = staging.get_valid_snapshots(
        staging.parse_records(filter_answered_calls(calls, AREA_POPULATION))
    )
    with_population = snapshots.withColumn("population", population_count()).filter(
        F.isnotnull("population")
    )
    latest = max_row_per_key(
        with_population, ["area_id"], [*staging.ARRIVAL_ORDER, "population"]
    )

    def process_batch(state: DataFrame, _: BatchId) -> None:
        # Materialize first: a join may skip partitions it doesn't need, but the state must be read in full.
        current_areas = materialize(
            state.select(*areas_table.schema.names), "area-states"
        )
        if areas_table.note() == links_fingerprint:
            _refresh_affected_markers(
                live_map,
                current_areas.subtract(areas_table.read()),
                links,
                current_areas,
            )
        else:
            live_map.replace(_build_markers(links, current_areas))
        # Write this last, so an interrupted batch detects the same changed areas on replay.
        areas_table.replace(current_areas, note=links_fingerprint)

    return for_each_batch(latest, warehouse, "live-map", process_batch).outputMode(
        "complete"
    )


def _map_bucket() -> Column:
    return F.pmod(F.hash("place_id"), F.lit(NUM_MAP_BUCKETS)).alias("sheet")


def _build_markers(links: DataFrame, current_areas: DataFrame) -> DataFrame:
    return (
        links.join(current_areas, "area_id")
        .groupBy("place_id", "peak_population")
        .agg(
            F.count("*").alias("n_areas"),
            F.sum("population").alias("current_population"),
            F.min("base_time").alias("oldest_time"),
        )
        .select(
            "*",
            percent_of("current_population", "peak_population").alias("live_index"),
            _map_bucket(),
        )
    )


def _refresh_affected_markers(
    live_map: Table,
    changed_areas: DataFrame,
    links: DataFrame,
    current_areas: DataFrame,
) -> None:
    linked_places = (
        links.join(changed_areas, "area_id", "left_semi")
        .select("place_id", _map_bucket())
        .distinct()
    )
    affected_places = materialize(linked_places, "changed-places")
    if buckets := live_map.partitions_of(affected_places):
        unchanged = live_map.read_with_bookkeeping(buckets).join(
            affected_places, "place_id", "left_anti"
        )
        recomputed = _build_markers(
            links.join(affected_places, "place_id", "left_semi"), current_areas
        )
        live_map.replace_partitions(unchanged.unionByName(recomputed), buckets)
