-- uses: dim_place_upsert
-- The place master after the recorded calls are merged into it, with the latest valid stored point.
FROM dim_place_upsert
LEFT JOIN (
    SELECT place_id, first(geom ORDER BY updated_at DESC, geom.lat DESC, geom.lng DESC) AS geom
    FROM dim_place WHERE abs(geom.lng) <= 180 AND abs(geom.lat) <= 90
    GROUP BY place_id
) USING (place_id)
