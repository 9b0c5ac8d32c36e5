-- uses: stg_place
WITH versions AS (
    SELECT *, true AS stored FROM dim_place WHERE place_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, collected_at AS created_at, collected_at AS updated_at, false AS stored FROM stg_place
)
SELECT place_id,
       first(display_name ORDER BY updated_at DESC, display_name DESC) FILTER (display_name NOTNULL) AS display_name,
       first(formatted_address ORDER BY updated_at DESC, formatted_address DESC) FILTER (formatted_address NOTNULL)
           AS formatted_address,
       first(lat ORDER BY updated_at DESC, lat DESC, lng DESC) FILTER (abs(lng) <= 180 AND abs(lat) <= 90) AS lat,
       first(lng ORDER BY updated_at DESC, lat DESC, lng DESC) FILTER (abs(lng) <= 180 AND abs(lat) <= 90) AS lng,
       first(types ORDER BY updated_at DESC, [(t NOTNULL, t) FOR t IN types] DESC) FILTER (types NOTNULL) AS types,
       first(rating ORDER BY updated_at DESC, rating DESC) FILTER (NOT isnan(rating)) AS rating,
       first(user_rating_count ORDER BY updated_at DESC, user_rating_count DESC) FILTER (user_rating_count NOTNULL)
           AS user_rating_count,
       first(business_status ORDER BY updated_at DESC, business_status DESC) FILTER (business_status NOTNULL)
           AS business_status,
       min(created_at) AS created_at, max(updated_at) AS updated_at,
       CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'merged' ELSE 'inserted' END AS action
FROM versions
GROUP BY place_id
