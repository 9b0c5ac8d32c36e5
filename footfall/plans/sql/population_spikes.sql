-- uses: area_hour_population
SELECT area_id, base_date, base_hour, population,
       lag(population) OVER (PARTITION BY area_id ORDER BY base_date, base_hour) AS previous_population,
       CASE WHEN population = 0 THEN 'zero'
            WHEN previous_population > 0 AND population >= 3 * previous_population THEN 'surge'
            WHEN previous_population > 0 AND 3 * population <= previous_population THEN 'drop' END AS flag
FROM area_hour_population
QUALIFY flag IS NOT NULL
