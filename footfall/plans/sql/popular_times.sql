-- uses: scored_hours
SELECT place_id,
       CASE grouping(day_of_week, base_hour) WHEN 0 THEN 'weekday_hour' WHEN 1 THEN 'weekday' ELSE 'hour' END AS grain,
       day_of_week, base_hour, count(*) AS n_rows, avg(popularity_index) AS mean_index
FROM scored_hours
GROUP BY GROUPING SETS ((place_id, base_hour), (place_id, day_of_week), (place_id, day_of_week, base_hour))
