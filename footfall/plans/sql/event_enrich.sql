-- uses: index_hours, place_events
SELECT place_id, place_name, base_date, base_hour, coalesce(n_events, 0) AS n_events, event_name
FROM index_hours LEFT JOIN place_events USING (place_id, hour_start)
