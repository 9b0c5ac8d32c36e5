-- uses: open_hours
SELECT place_id, count(*) FILTER (is_open) AS n_open, count(*) FILTER (NOT is_open) AS n_closed,
       avg(popularity_index) FILTER (is_open) AS mean_index_open,
       avg(popularity_index) FILTER (NOT is_open) AS mean_index_closed
FROM open_hours
GROUP BY place_id
