"""Warehouse table definitions: the layer, schema, partitioning and clustering of each table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from footfall.sources.schemas import COUNT_FIELDS, INPUT_SCHEMAS

LAYERS = ("raw", "stg", "mart", "ml")

_SNAPSHOT_COLUMNS = f"""
    response_id bigint, position int, collected_at timestamp, source string, area_id string, area_name string,
    base_time timestamp, base_date date, base_hour bigint, congestion_level string, congestion_message string,
    {COUNT_FIELDS}"""


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a warehouse table.

    ``partition_by`` is a date column, a short label column, or a timestamp column whose UTC date is used.
    ``hourly`` tables are subpartitioned by ``base_hour``. Rows are sorted by ``cluster_by`` within each
    file, so filters on those columns skip most Parquet pages. ``bookkeeping`` declares internal metadata
    columns, which are written when a load includes them and read only on request.
    """

    layer: str
    name: str
    columns: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    bookkeeping: str | None = None
    hourly: bool = False


PLACES_RAW = TableSpec(
    "raw",
    "google_places_raw",
    "collected_at timestamp, query string, place_id string, raw_json string, source string",
    partition_by="collected_at",
    cluster_by=("place_id", "source"),
    bookkeeping="response_id bigint",
)
POPULATION_RAW = TableSpec(
    "raw",
    "seoul_realtime_population",
    "collected_at timestamp, area_name string, raw_json string, source string",
    partition_by="collected_at",
    cluster_by=("area_name", "source"),
    bookkeeping="response_id bigint",
)
RECORDED_CALLS = TableSpec(
    "raw",
    "api_responses",
    INPUT_SCHEMAS["api_responses"],
    partition_by="collected_at",
    cluster_by=("source", "name"),
)
FAILED_CALLS = TableSpec(
    "raw",
    "failed_calls",
    """response_id bigint, manifest_id bigint, source string, name string, collected_at timestamp,
    http_status int, outcome string, error string""",
    partition_by="collected_at",
    cluster_by=("source", "name"),
)

STAGED_PLACES = TableSpec(
    "stg",
    "stg_place",
    """response_id bigint, position int, collected_at timestamp, place_id string, display_name string,
    formatted_address string, lat double, lng double, types array<string>, rating double,
    user_rating_count bigint, business_status string, regular_opening_hours string, source string""",
    cluster_by=("place_id",),
)
STAGED_POPULATION = TableSpec(
    "stg",
    "stg_population",
    f"{_SNAPSHOT_COLUMNS}, lng double, lat double",
    partition_by="base_date",
    cluster_by=("area_id", "base_hour"),
)
REJECTED_RECORDS = TableSpec(
    "stg",
    "rejected_population_records",
    """response_id bigint, position int, name string, collected_at timestamp,
    failed_columns array<string>, record string""",
)
PUBLIC_POPULATION = TableSpec(
    "stg",
    "stg_public_population",
    """file_name string, base_date date, base_hour bigint, area_id string, area_name string,
    population_total bigint, male_count bigint, female_count bigint""",
    partition_by="base_date",
    cluster_by=("area_id", "base_hour"),
)
PUBLIC_HOURS = replace(
    PUBLIC_POPULATION,
    name="public_population_hours",
    columns=f"{PUBLIC_POPULATION.columns}, loaded_at timestamp",
)
REJECTED_LINES = TableSpec(
    "stg", "rejected_csv_lines", "file_name string, line_text string, status string"
)
CITY_CONTEXT = TableSpec(
    "stg",
    "stg_city_context",
    """response_id bigint, section string, position int, area_id string, label string,
    start_time timestamp, end_time timestamp, measure double""",
    partition_by="section",
    cluster_by=("start_time", "area_id"),
)
REJECTED_PLACES = TableSpec(
    "stg", "rejected_places", f"{INPUT_SCHEMAS['dim_place']}, reason string"
)
UNUSABLE_PLACES = TableSpec("stg", "unusable_places", REJECTED_PLACES.columns)
UNUSABLE_POPULATION = TableSpec(
    "stg",
    "unusable_population",
    f"{INPUT_SCHEMAS['fact_population_hourly']}, reason string",
)
ORIGINAL_PLACES = TableSpec(
    "stg", "original_places", INPUT_SCHEMAS["dim_place"], cluster_by=("place_id",)
)

PLACES = replace(
    ORIGINAL_PLACES, layer="mart", name="dim_place", bookkeeping="filled boolean"
)
EVENTS = TableSpec(
    "mart",
    "dim_event",
    """event_id bigint, listing_id bigint, event_name string, lng double, lat double, start_time timestamp,
    end_time timestamp, created_at timestamp, updated_at timestamp, usable boolean""",
    cluster_by=("event_id",),
)
POPULATION = TableSpec(
    "mart",
    "fact_population_hourly",
    INPUT_SCHEMAS["fact_population_hourly"],
    partition_by="base_date",
    cluster_by=("area_name", "base_hour", "source"),
)
PUBLISHED_POPULATION = TableSpec(
    "mart",
    "published_population",
    """area_id string, source string, base_time timestamp, population_total bigint, male_count bigint,
    female_count bigint, age_10 bigint, age_20 bigint, age_30 bigint, age_40 bigint, age_50 bigint,
    age_60_plus bigint, n_suppressed int, suppressed boolean""",
)
PUBLISHED_MAP = TableSpec(
    "mart",
    "published_map_layer",
    """place_id string, place_name string, base_date date, base_hour bigint, population_nearby bigint,
    popularity_index double, lng double, lat double, rating double, suppressed boolean""",
    cluster_by=("place_id",),
)
PUBLISHED_GRID = TableSpec(
    "mart",
    "published_grid_population",
    """cell_x bigint, cell_y bigint, base_date date, base_hour bigint, population bigint, n_areas bigint,
    suppressed boolean""",
    partition_by="base_date",
    cluster_by=("base_hour", "cell_x", "cell_y"),
)
PUBLISHED_DISTRICTS = TableSpec(
    "mart",
    "published_district_population",
    """district_id bigint, base_date date, base_hour bigint, kind string, population bigint, n_areas bigint,
    suppressed boolean""",
    partition_by="base_date",
    cluster_by=("district_id", "base_hour"),
)
PUBLISHED_DEMOGRAPHICS = TableSpec(
    "mart",
    "published_demographic_mix",
    "area_id string, base_hour bigint, dimension string, band string, people bigint, share double, suppressed boolean",
    cluster_by=("area_id", "base_hour"),
)
POPULARITY = TableSpec(
    "mart",
    "fact_place_popularity_hourly",
    """base_date date, base_hour bigint, place_id string, place_name string, source string,
    population_nearby bigint, popularity_index double, baseline_avg double, day_of_week string,
    is_holiday boolean, weather string, event_name string, loaded_at timestamp""",
    partition_by="base_date",
    cluster_by=("place_id", "base_hour"),
)
CLEAN_POPULARITY = TableSpec(
    "mart",
    "fact_place_popularity_clean",
    """place_id string, base_date date, base_hour bigint, place_name string, n_areas bigint,
    population_nearby bigint, popularity_index double, baseline_avg double""",
    partition_by="base_date",
    cluster_by=("place_id", "base_hour"),
)
INCREMENTAL_POPULARITY = TableSpec(
    "mart",
    "fact_place_popularity_incremental",
    """place_id string, place_name string, base_date date, base_hour bigint, population_nearby bigint,
    popularity_index double, baseline_avg double, change string""",
    partition_by="base_date",
    cluster_by=("place_id", "base_hour"),
    bookkeeping="population_before bigint",
)
MULTIPLIERS = TableSpec(
    "mart",
    "index_multipliers",
    "factor string, level string, n_rows bigint, mean_index double, multiplier double",
)

INGESTED_CALLS = TableSpec(
    "raw",
    "ingested_calls",
    "response_id bigint, collected_at timestamp",
    "collected_at",
    ("response_id",),
)
WATCHED_CALLS = replace(INGESTED_CALLS, layer="stg", name="watched_calls")
STAGED_CALLS = replace(INGESTED_CALLS, layer="stg", name="staged_calls")
MERGED_CALLS = replace(INGESTED_CALLS, layer="stg", name="merged_calls")
MERGED_POPULATION_CALLS = replace(
    INGESTED_CALLS, layer="stg", name="merged_population_calls"
)
LATE_SNAPSHOTS = TableSpec(
    "stg", "late_snapshots", _SNAPSHOT_COLUMNS, "collected_at", ("response_id",)
)
LIVE_HOURLY = TableSpec(
    "mart",
    "live_population_hourly",
    _SNAPSHOT_COLUMNS,
    "base_date",
    ("area_id",),
    hourly=True,
)
LIVE_NEARBY = TableSpec(
    "mart",
    "live_place_population",
    "place_id string, place_name string, base_date date, base_hour bigint, population_500m bigint",
    partition_by="base_date",
    cluster_by=("place_id",),
    hourly=True,
)
LIVE_AREAS = TableSpec(
    "stg", "live_areas", "area_id string, base_time timestamp, population bigint"
)
LIVE_MAP = TableSpec(
    "mart",
    "live_map",
    """place_id string, n_areas bigint, current_population bigint, oldest_time timestamp,
    peak_population bigint, live_index double""",
    partition_by="sheet",
    cluster_by=("place_id",),
    bookkeeping="sheet int",
)
FAILURE_ALERTS = TableSpec(
    "mart",
    "failure_alerts",
    "source string, window_start timestamp, n_calls bigint, n_failed bigint, failure_rate double",
    partition_by="window_start",
    cluster_by=("source", "window_start"),
)
CALL_WINDOWS = replace(FAILURE_ALERTS, layer="stg", name="call_windows")

WEEK_FORECAST = TableSpec(
    "ml",
    "week_forecast",
    """place_id string, base_date date, base_hour bigint, actual bigint, training_mean double,
    seasonal_mean double, predicted double""",
    partition_by="base_date",
    cluster_by=("place_id", "base_hour"),
)
OUTLOOK = TableSpec(
    "ml",
    "crowd_outlook",
    "place_id string, base_date date, base_hour bigint, predicted double, predicted_index double",
    partition_by="base_date",
    cluster_by=("place_id", "base_hour"),
)
NEXT_HOUR_FORECAST = TableSpec(
    "ml",
    "next_hour_forecast",
    "area_id string, base_date date, base_hour bigint, actual bigint, previous_population bigint, predicted double",
    partition_by="base_date",
    cluster_by=("area_id", "base_hour"),
)
LEVEL_FORECAST = TableSpec(
    "ml",
    "level_forecast",
    """area_id string, base_date date, base_hour bigint, actual_level string, usual_level string,
    predicted_level string""",
    partition_by="base_date",
    cluster_by=("area_id", "base_hour"),
)
PATTERN_CENTRES = TableSpec(
    "ml", "day_pattern_centres", "cluster_id int, n_places bigint, centre array<double>"
)

# Tables created when a warehouse is initialized. All others are created on first load.
CORE_TABLES = (PLACES_RAW, POPULATION_RAW, PLACES, POPULATION, POPULARITY)
