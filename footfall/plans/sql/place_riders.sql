-- uses: located_places
WITH entrances AS (
    SELECT DISTINCT geom, geom.lng AS lng, geom.lat AS lat
    FROM station_ridership
    WHERE abs(geom.lng) <= 180 AND abs(geom.lat) <= 90
), near AS (
    SELECT DISTINCT place_id, e.geom FROM located_places p, entrances e WHERE distance_m(p, e) <= 500
)
SELECT place_id, base_date, base_hour, sum(coalesce(boardings, 0) + coalesce(alightings, 0))::BIGINT AS riders,
       count(DISTINCT station_id) AS n_stations
FROM near JOIN (SELECT DISTINCT * FROM station_ridership) USING (geom)
GROUP BY ALL
