-- uses: judged_calls
SELECT source, to_timestamp(epoch(time_bucket(INTERVAL 10 MINUTE, utc))) AS window_start, count(*) AS n_calls,
       count(*) FILTER (outcome <> 'ok') AS n_failed, n_failed / n_calls AS failure_rate
FROM (SELECT DISTINCT * FROM judged_calls)
GROUP BY source, window_start
HAVING n_failed >= 3 AND 5 * n_failed >= n_calls
