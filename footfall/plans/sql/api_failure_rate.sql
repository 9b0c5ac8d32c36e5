-- uses: judged_calls
SELECT source, to_timestamp(epoch(date_trunc('hour', utc))) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (http_status >= 500) AS n_5xx,
       count(*) FILTER (http_status IS NULL) AS n_no_response,
       count(*) FILTER (outcome = 'bad_body') AS n_bad_body,
       count(*) FILTER (outcome <> 'ok') / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM judged_calls)
GROUP BY ALL
