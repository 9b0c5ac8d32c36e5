-- uses: area_centres, located_places
-- The area centres and place points inside each district, by counting the edges east of them.
WITH rings AS (
    SELECT district_id, kind, ring, list_append(ring[2:], ring[1]) AS successors
    FROM district_shapes
    WHERE len(ring) >= 3 AND list_bool_and([coalesce(abs(v.lng) <= 180 AND abs(v.lat) <= 90, false) FOR v IN ring])
), edges AS (
    SELECT district_id, kind, if(a.lat <= b.lat, a, b) AS s, if(a.lat <= b.lat, b, a) AS n
    FROM (SELECT district_id, kind, unnest(ring) AS a, unnest(successors) AS b FROM rings)
), points AS (
    SELECT lng, lat FROM area_centres UNION SELECT lng, lat FROM located_places
)
SELECT district_id, kind, lng, lat
FROM points JOIN edges ON s.lat <= lat AND lat < n.lat
WHERE lng < s.lng + (lat - s.lat) * (n.lng - s.lng) / (n.lat - s.lat)
GROUP BY ALL
HAVING count(*) & 1 = 1
