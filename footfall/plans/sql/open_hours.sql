-- uses: scored_hours
-- The index rows of places with opening periods, each marked as open or not.
WITH listed AS (
    SELECT place_id,
           unnest(json_extract(if(json_valid(regular_opening_hours), regular_opening_hours, NULL), '$.periods[*]')) AS p
    FROM dim_place
), periods AS (
    SELECT place_id, (p ->> '$.close') IS NULL AS always,
           coalesce((p ->> '$.open.day')::INT, 0) * 1440 + coalesce((p ->> '$.open.hour')::INT, 0) * 60
               + coalesce((p ->> '$.open.minute')::INT, 0) AS opens,
           coalesce((p ->> '$.close.day')::INT, 0) * 1440 + coalesce((p ->> '$.close.hour')::INT, 0) * 60
               + coalesce((p ->> '$.close.minute')::INT, 0) AS closes
    FROM listed
    WHERE (p ->> '$.open') IS NOT NULL
)
SELECT place_id, day_of_week, base_hour, population_nearby, popularity_index,
       bool_or(always OR if(opens < closes, t >= opens AND t < closes, t >= opens OR t < closes)) AS is_open
FROM (SELECT *, dayofweek(base_date) * 1440 + base_hour * 60 AS t FROM scored_hours) JOIN periods USING (place_id)
GROUP BY place_id, place_name, base_date, day_of_week, base_hour, population_nearby, popularity_index
