-- uses: population_spikes
SELECT area_id, base_date, area_id IN (SELECT area_id FROM dim_area) AS registered, count(*) AS n_rows,
       24 - count(DISTINCT base_hour) FILTER (base_hour BETWEEN 0 AND 23) AS n_missing_hours,
       count(base_time) - count(DISTINCT (source, base_time)) FILTER (base_time IS NOT NULL) AS n_duplicates,
       count(*) FILTER (coalesce(population_total, max_population, -1) < 0) AS n_bad_counts,
       count(*) FILTER ((abs(geom.lng) <= 180 AND abs(geom.lat) <= 90) IS NOT TRUE) AS n_unlocated,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(base_time) > 86400000000) AS n_late,
       (SELECT count(*) FROM population_spikes s WHERE s.area_id = f.area_id AND s.base_date = f.base_date) AS n_spikes
FROM fact_population_hourly f
WHERE area_id IS NOT NULL AND base_date IS NOT NULL
GROUP BY area_id, base_date
