-- uses: index_hours, place_riders
SELECT place_id, place_name, base_date, base_hour, riders, coalesce(n_stations, 0) AS n_stations
FROM index_hours LEFT JOIN place_riders USING (place_id, base_date, base_hour)
