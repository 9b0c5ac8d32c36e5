-- uses: ok_calls
SELECT source, utc::DATE AS utc_date, count(*) AS n_before, count(*) FILTER (expired) AS n_expired,
       count(*) FILTER (NOT expired) AS n_kept,
       coalesce(sum(strlen(body)) FILTER (expired), 0)::BIGINT AS expired_bytes
FROM (SELECT *, utc <= TIMESTAMP '2025-03-03 12:00:00' - INTERVAL 365 DAY AS expired FROM ok_calls)
GROUP BY ALL
