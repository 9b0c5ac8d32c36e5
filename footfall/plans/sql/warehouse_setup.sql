SELECT 'google_places_raw' AS table_name, 'raw' AS layer, 5 AS n_columns, 0::BIGINT AS n_rows, 0::BIGINT AS n_dates
UNION ALL SELECT 'seoul_realtime_population', 'raw', 4, 0, 0
UNION ALL SELECT 'dim_place', 'mart', 15, count(*), 0 FROM dim_place
UNION ALL SELECT 'fact_population_hourly', 'mart', 21, count(*), count(DISTINCT base_date) FROM fact_population_hourly
UNION ALL SELECT 'fact_place_popularity_hourly', 'mart', 13, 0, 0
