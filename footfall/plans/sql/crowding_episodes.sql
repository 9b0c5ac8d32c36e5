-- uses: scored_hours
WITH crowded AS (
    SELECT place_id, base_date + to_hours(base_hour) AS time,
           max(popularity_index) AS level, max(population_nearby) AS people
    FROM scored_hours
    WHERE popularity_index >= 75
    GROUP BY ALL
), starts AS (
    SELECT place_id, time AS began
    FROM crowded c
    WHERE NOT EXISTS (FROM crowded b WHERE b.place_id = c.place_id AND b.time = c.time - INTERVAL 1 HOUR)
)
SELECT c.place_id, began::DATE AS base_date, hour(began) AS base_hour, count(*) AS n_hours,
       max(level) AS highest_index, avg(people) AS mean_population
FROM crowded c ASOF JOIN starts s ON c.place_id = s.place_id AND time >= began
GROUP BY c.place_id, began
