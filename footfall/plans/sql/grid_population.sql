-- uses: area_centres, area_hour_population
SELECT floor(round(lng * 1e6) / 1e4)::BIGINT AS cell_x, floor(round(lat * 1e6) / 1e4)::BIGINT AS cell_y,
       base_date, base_hour, sum(population)::BIGINT AS population, count(*) AS n_areas
FROM area_hour_population JOIN area_centres USING (area_id)
GROUP BY ALL
