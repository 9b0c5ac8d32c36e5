-- uses: index_context
-- The enriched index table without loaded_at, which is the time of the run.
SELECT base_date, base_hour, place_id, place_name, source, population_nearby, popularity_index, baseline_avg,
       day_of_week, coalesce(day_type = 'holiday', false) AS is_holiday, weather, event_name
FROM index_context
