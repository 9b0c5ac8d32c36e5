"""Effects of day type, weather and events on crowding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import split_hour_number, to_hour_number
from footfall.functions.measures import band, nan_to_null, divide_if_positive
from footfall.mart.adjustment import CONTEXT_FACTORS, UNKNOWN, add_context_levels
from footfall.mart.nearby import RADIUS_M
from footfall.operators.day_rows import split_spans_by_date
from footfall.operators.joins import salted_join
from footfall.operators.proximity import join_within_radius
from footfall.session import materialize
from footfall.staging.places import get_place_types
from footfall.staging.population import get_area_centres

# Temperature band labels, and the lower bound in degrees Celsius of each band after the first.
TEMPERATURE_BANDS = ("freezing", "cold", "mild")
TEMPERATURE_THRESHOLDS = (0, 10)


def compute_place_effects(enriched_mart: DataFrame) -> DataFrame:
    """Compute mean population and its ratio to the baseline for the same hours, per place, factor and level."""
    agg_exprs = {
        "n_rows": F.count("*"),
        "population": F.sum("population_nearby"),
        "baseline": F.sum("baseline_avg"),
    }
    context_totals = (
        add_context_levels(
            enriched_mart.dropna(subset=["place_id", "base_date", "base_hour"])
        )
        .groupBy("place_id", *CONTEXT_FACTORS)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return (
        context_totals.unpivot(
            ["place_id", *agg_exprs], list(CONTEXT_FACTORS), "factor", "level"
        )
        .groupBy("place_id", "factor", "level")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("population") / F.sum("n_rows")).alias("mean_population"),
            divide_if_positive(F.sum("population"), F.sum("baseline")).alias(
                "baseline_ratio"
            ),
        )
    )


def compute_weather_effects(
    mart_with_weather: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute the mean index and mean baseline ratio per place type, weather and temperature band.

    Rows are pre-aggregated per place before the join to place types fans them out, which also
    gives the place count without a distinct aggregate.
    """
    temperature_band = F.coalesce(
        band(nan_to_null("temperature_c"), TEMPERATURE_THRESHOLDS, TEMPERATURE_BANDS),
        F.lit(UNKNOWN),
    )
    baseline_ratio = divide_if_positive(
        F.col("population_nearby"), F.col("baseline_avg")
    )
    place_totals = (
        mart_with_weather.filter(F.isnotnull("weather"))
        .groupBy("place_id", "weather", temperature_band.alias("temperature_band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("popularity_index").alias("index_sum"),
            F.count("popularity_index").alias("index_count"),
            F.sum(baseline_ratio).alias("ratio_sum"),
            F.count(baseline_ratio).alias("ratio_count"),
        )
    )
    return (
        place_totals.join(get_place_types(places), "place_id")
        .groupBy("place_type", "weather", "temperature_band")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_places"),
            F.try_divide(F.sum("index_sum"), F.sum("index_count")).alias("mean_index"),
            F.try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias(
                "baseline_ratio"
            ),
        )
    )


def compute_event_effects(
    events: DataFrame,
    spans: DataFrame,
    series: DataFrame,
    areas: DataFrame,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Compare observed and expected population over the area-hours affected by each usable event.

    The expected value is the area's mean for the same weekday and hour across weeks with no event
    in that slot. Hours with no such week are excluded. Each event's hours are encoded as one
    bitmask per day to avoid exploding them into rows.
    """
    join_keys = ["area_id", "base_date"]
    event_areas = join_within_radius(spans, get_area_centres(areas), radius_m).select(
        "event_id", "area_id", "first", "last"
    )
    hour_mask_expr = "shiftleft(2, int(last)) - shiftleft(1, int(first)) AS hours"
    event_area_days = materialize(
        split_spans_by_date(event_areas).selectExpr(
            "event_id", *join_keys, hour_mask_expr
        ),
        "event-touches",
    )
    is_event_hour = F.expr("getbit(hours, base_hour) <=> 1")
    hour_of_week_window = Window.partitionBy(
        "area_id", F.weekday("base_date"), "base_hour"
    )
    event_hours = (
        series.withColumns(split_hour_number(to_hour_number()))
        .join(
            event_area_days.groupBy(*join_keys).agg(F.bit_or("hours").alias("hours")),
            join_keys,
            "left",
        )
        .withColumn(
            "expected",
            F.avg(F.when(~is_event_hour, F.col("population"))).over(
                hour_of_week_window
            ),
        )
        .filter(is_event_hour & F.isnotnull("expected"))
        .drop("hours")
    )
    event_totals = (
        salted_join(event_area_days, event_hours, join_keys)
        .filter(is_event_hour)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_area_hours"),
            F.sum("population").alias("observed"),
            F.sum("expected").alias("expected"),
        )
    )
    return (
        events.filter("usable")
        .select("event_id")
        .join(event_totals, "event_id", "left")
        .fillna({"n_area_hours": 0})
        .withColumn(
            "uplift_ratio", divide_if_positive(F.col("observed"), F.col("expected"))
        )
    )
