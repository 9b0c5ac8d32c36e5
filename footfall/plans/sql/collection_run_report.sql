-- uses: judged_calls
SELECT run_id, min(collected_at) AS started_at,
       count(*) FILTER (outcome = 'ok' AND source = 'google_places') AS places_ok,
       count(*) FILTER (outcome = 'ok' AND source = 'seoul_population') AS population_ok,
       count(*) FILTER (outcome = 'ok' AND source NOT IN ('google_places', 'seoul_population')) AS other_ok,
       count(*) FILTER (outcome <> 'ok') AS n_errors,
       coalesce(list(source || ':' || name ORDER BY ordinal, response_id) FILTER (outcome <> 'ok'), [])
           AS failed_targets,
       CASE WHEN n_errors > 0 THEN 207 ELSE 200 END AS status
FROM (SELECT DISTINCT * FROM judged_calls)
GROUP BY run_id
