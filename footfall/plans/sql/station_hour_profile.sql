-- uses: area_centres, area_hour_population
WITH entrances AS (
    SELECT DISTINCT station_id, geom.lng AS lng, geom.lat AS lat
    FROM station_ridership
    WHERE abs(geom.lng) <= 180 AND abs(geom.lat) <= 90
), crowds AS (
    SELECT station_id, base_date, base_hour, sum(population)::DOUBLE AS population
    FROM (SELECT DISTINCT station_id, area_id FROM entrances e, area_centres a WHERE distance_m(e, a) <= 500)
    JOIN area_hour_population USING (area_id)
    GROUP BY ALL
), rides AS (
    SELECT station_id, base_date, base_hour, sum(coalesce(boardings, 0) + coalesce(alightings, 0))::DOUBLE AS riders
    FROM (SELECT DISTINCT * FROM station_ridership)
    GROUP BY ALL
)
SELECT station_id, base_hour, count(*) AS n_days, avg(riders) AS mean_riders, count(population) AS n_days_observed,
       avg(population) AS mean_population,
       sum(riders) FILTER (population IS NOT NULL) / nullif(sum(population), 0) AS riders_per_person
FROM rides LEFT JOIN crowds USING (station_id, base_date, base_hour)
GROUP BY ALL
