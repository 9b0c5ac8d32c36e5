-- uses: area_hour_population
SELECT area_id, category, count(*) AS n_hours, sum(spend)::BIGINT AS amount_won,
       CASE WHEN count(DISTINCT spend) > 1 AND count(DISTINCT population) > 1
            THEN corr(population, spend) END AS correlation
FROM (
    SELECT area_id, category, base_date, base_hour, sum(amount_won) AS spend
    FROM card_spend
    WHERE category IS NOT NULL AND amount_won IS NOT NULL
    GROUP BY ALL
)
JOIN area_hour_population USING (area_id, base_date, base_hour)
GROUP BY ALL
