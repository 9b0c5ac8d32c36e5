-- The master rows that have a valid point, at that point.
SELECT *
FROM (
    SELECT * REPLACE (if(geom IS NULL, lng, geom.lng) AS lng, if(geom IS NULL, lat, geom.lat) AS lat) FROM dim_place
)
WHERE abs(lng) <= 180 AND abs(lat) <= 90
