-- uses: popularity_index
-- The index rows with the instant at which their hour starts.
SELECT * EXCLUDE (is_holiday, weather, event_name),
       to_timestamp(epoch(base_date) + (base_hour - 9) * 3600) AS hour_start
FROM popularity_index
