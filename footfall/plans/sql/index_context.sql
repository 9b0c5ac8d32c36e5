-- uses: index_weather, day_types, place_events
SELECT *, if(n_events IS NULL, 'no', 'yes') AS event
FROM index_weather LEFT JOIN day_types USING (base_date) LEFT JOIN place_events USING (place_id, hour_start)
