SELECT place_id, lat, lng, if(filled, lng, geom.lng) AS geom_lng, if(filled, lat, geom.lat) AS geom_lat, filled
FROM (SELECT *, coalesce(geom IS NULL AND abs(lng) <= 180 AND abs(lat) <= 90, false) AS filled FROM dim_place)
