SELECT base_date, area_name, source, count(*) AS n_rows, count(DISTINCT base_hour) AS n_hours,
       count(geom) AS n_located, sum(population_total)::BIGINT AS population_sum
FROM fact_population_hourly
WHERE base_date BETWEEN '2025-02-10' AND '2025-02-16'
GROUP BY ALL
