-- uses: district_points, area_centres, area_hour_population
SELECT district_id, base_date, base_hour, kind, sum(population)::BIGINT AS population, count(*) AS n_areas
FROM district_points JOIN area_centres USING (lng, lat) JOIN area_hour_population USING (area_id)
GROUP BY ALL
