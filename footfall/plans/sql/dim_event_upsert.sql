SELECT event_id, listing_id, event_name, geom.lng AS lng, geom.lat AS lat, start_time, end_time,
       min(listed_at) OVER (PARTITION BY event_id) AS created_at, listed_at AS updated_at,
       coalesce(abs(geom.lng) <= 180 AND abs(geom.lat) <= 90 AND end_time > start_time, false) AS usable
FROM event_listings
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, listing_id DESC) = 1
