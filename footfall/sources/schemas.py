"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

POINT_TYPE = "struct<lng:double,lat:double>"

SEX_COUNTS = ("male_count", "female_count")
AGE_COUNTS = ("age_10", "age_20", "age_30", "age_40", "age_50", "age_60_plus")
COUNT_COLUMNS = (
    "min_population",
    "max_population",
    "population_total",
    *SEX_COUNTS,
    *AGE_COUNTS,
)
COUNT_FIELDS = ", ".join(f"{col_name} bigint" for col_name in COUNT_COLUMNS)

INPUT_SCHEMAS = {
    "target_manifests": "manifest_id bigint, google_place_queries array<string>, seoul_realtime_areas array<string>",
    "api_responses": """
        response_id bigint, run_id bigint, manifest_id bigint, ordinal int, source string, name string,
        collected_at timestamp, http_status int, body string, error string""",
    "dim_place": f"""
        place_id string, place_resource_name string, display_name string, formatted_address string,
        lat double, lng double, geom {POINT_TYPE}, types array<string>, rating double, user_rating_count bigint,
        regular_opening_hours string, business_status string, source string,
        created_at timestamp, updated_at timestamp""",
    "dim_area": "area_id string, area_name string, lat double, lng double",
    "fact_population_hourly": f"""
        base_time timestamp, base_date date, base_hour bigint, area_id string, area_name string, source string,
        congestion_level string, congestion_message string, {COUNT_FIELDS}, geom {POINT_TYPE}, loaded_at timestamp""",
    "population_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "district_shapes": f"district_id bigint, district_name string, kind string, ring array<{POINT_TYPE}>",
    "holiday_calendar": "base_date date, holiday_name string",
    "weather_readings": f"""
        reading_id bigint, zone_id bigint, geom {POINT_TYPE}, observed_at timestamp, weather string,
        temperature_c double, precipitation_mm double""",
    "event_listings": f"""
        listing_id bigint, event_id bigint, event_name string, geom {POINT_TYPE},
        start_time timestamp, end_time timestamp, listed_at timestamp""",
    "station_ridership": f"""
        station_id bigint, station_name string, line_name string, geom {POINT_TYPE},
        base_date date, base_hour bigint, boardings bigint, alightings bigint""",
    "card_spend": """
        area_id string, base_date date, base_hour bigint, category string, amount_won bigint, payment_count bigint""",
}
