-- uses: grid_population
WITH RECURSIVE busy AS (
    SELECT cell_x, cell_y, avg(population::DOUBLE) AS mean_population
    FROM grid_population
    GROUP BY ALL
    HAVING mean_population >= 1000
), reached(cell_x, cell_y, mean_population, x, y, people) AS (
    SELECT *, * FROM busy
    UNION
    SELECT r.cell_x, r.cell_y, r.mean_population, b.*
    FROM reached r JOIN busy b ON abs(b.cell_x - x) <= 1 AND abs(b.cell_y - y) <= 1
)
SELECT cell_x, cell_y, mean_population, min(x) AS zone_x, first(y ORDER BY x, y) AS zone_y, count(*) AS zone_cells,
       sum(people) AS zone_population
FROM reached
GROUP BY ALL
