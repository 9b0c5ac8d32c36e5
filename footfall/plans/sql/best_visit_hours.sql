-- uses: open_hours
WITH typical AS (
    SELECT place_id, day_of_week, base_hour, avg(population_nearby::DOUBLE) AS crowd, avg(popularity_index) AS level
    FROM open_hours
    WHERE is_open
    GROUP BY ALL
)
SELECT place_id, day_of_week, count(*) AS n_open_hours,
       first(base_hour ORDER BY crowd, base_hour) AS quietest_hour,
       first(level ORDER BY crowd, base_hour) AS quietest_index,
       first(base_hour ORDER BY crowd DESC, base_hour) AS busiest_hour,
       first(level ORDER BY crowd DESC, base_hour) AS busiest_index
FROM typical
GROUP BY place_id, day_of_week
