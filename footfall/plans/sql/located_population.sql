SELECT area_id, base_date, base_hour, loaded_at, coalesce(population_total, max_population, 0) AS people,
       geom.lng AS lng, geom.lat AS lat
FROM fact_population_hourly
WHERE abs(geom.lng) <= 180 AND abs(geom.lat) <= 90
