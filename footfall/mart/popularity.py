"""The crowding index: each place's nearby population as a percentage of its own peak."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import timestamp_literal, weekday_name
from footfall.functions.measures import percent_of
from footfall.mart.nearby import PLACE_KEYS, RADIUS_M, create_nearby_view, nearby_days
from footfall.operators.day_rows import repartition_by_date, per_hour, explode_day_rows
from footfall.operators.joins import null_safe_join
from footfall.operators.picking import max_row_per_key
from footfall.session import scratch_scope
from footfall.sources import tables
from footfall.sources.warehouse import Table, Warehouse
from footfall.staging.places import backfill_geom

# The value of the index table's source column.
INDEX_SOURCE = "population_500m"


def score(days: DataFrame, **extra_peaks: str) -> DataFrame:
    """Add each place's peak and baseline to day rows of ``population_nearby``.

    ``peak_population`` is the all-time maximum per place id, and ``baseline_avg`` is its mean per hour
    of day. ``extra_peaks`` maps the names of additional peak columns to their measure columns.

    The statistics are aggregated and joined back, because a window would put all rows for an id into one
    task. The sort-merge join keeps each place's days adjacent for downstream aggregations.
    """
    measures = {"peak_population": "population_nearby", **extra_peaks}
    place_stats = (
        days.groupBy("place_id", "first_hour")
        .agg(
            _baseline_avg(),
            *[
                F.max(F.array_max(measure)).alias(name)
                for name, measure in measures.items()
            ],
        )
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy("place_id"))
                for name in measures
            }
        )
    )
    return null_safe_join(days, place_stats.hint("merge"), ["place_id", "first_hour"])


def compute_baselines(days: DataFrame) -> DataFrame:
    """Compute ``baseline_avg`` and its sample size ``n_rows`` per place id and hour of day."""
    n_rows = per_hour("count(population_nearby[{hour}])").alias("n_rows")
    hours = explode_day_rows(
        days.groupBy("place_id", "first_hour").agg(_baseline_avg(), n_rows),
        "baseline_avg",
    )
    return hours.select("place_id", "base_hour", "n_rows", "baseline_avg")


def compute_peaks(days: DataFrame) -> DataFrame:
    """Compute ``peak_population`` per place id, with the latest date and hour at which it was reached."""
    daily_peaks = days.selectExpr(
        "*", "array_max(population_nearby) AS peak_population"
    ).selectExpr(
        "*",
        "first_hour + 24 - array_position(reverse(population_nearby), peak_population) AS base_hour",
    )
    return max_row_per_key(
        daily_peaks, ["place_id"], ["peak_population", "base_date", "base_hour"]
    )


def build_index_rows(scored: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Explode scored day rows into hourly rows with all columns of the index table.

    ``popularity_index`` is null where the peak is zero. Missing context columns default to null or false.
    """
    null_string = F.lit(None).cast("string")
    context_defaults = {
        "is_holiday": F.lit(False),
        "weather": null_string,
        "event_name": null_string,
    }
    return explode_day_rows(scored, "population_nearby").withColumns(
        {
            "source": F.lit(INDEX_SOURCE),
            "popularity_index": percent_of("population_nearby", "peak_population"),
            "day_of_week": weekday_name(F.col("base_date")),
            "loaded_at": timestamp_literal(loaded_at or datetime.now(timezone.utc)),
            **{
                name: value
                for name, value in context_defaults.items()
                if name not in scored.columns
            },
        }
    )


def add_baseline_index(rows: DataFrame) -> DataFrame:
    """Add the nearby population as a percentage of its baseline for that hour of day. It may exceed 100."""
    return rows.withColumn(
        "baseline_index", percent_of("population_nearby", "baseline_avg")
    )


def overwrite_index(
    table: Table, scored: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite an index table from scored day rows and return the stored table.

    A new peak rescales a place's entire history, so every date must be rewritten.
    """
    rows = build_index_rows(repartition_by_date(scored, PLACE_KEYS), loaded_at)
    table.replace_in_order(rows.select(*table.schema.names))
    return table.read()


@scratch_scope()
def build_mart(
    warehouse: Warehouse,
    radius_m: float = RADIUS_M,
    loaded_at: datetime | None = None,
    population: DataFrame | None = None,
) -> DataFrame:
    """Backfill missing points in the master, create the nearby view and overwrite the index table.

    Facts stored outside the warehouse can be passed as ``population`` to avoid copying them in.
    Returns the stored table.
    """
    backfill_geom(warehouse)
    facts = (
        warehouse.table(tables.POPULATION).read() if population is None else population
    )
    places = warehouse.table(tables.PLACES).read()
    create_nearby_view(nearby_days(places, facts, radius_m, lazy=True))
    return overwrite_index(
        warehouse.table(tables.POPULARITY),
        score(nearby_days(places, facts, radius_m)),
        loaded_at,
    )


def _baseline_avg() -> Column:
    return per_hour("avg(population_nearby[{hour}])").alias("baseline_avg")
