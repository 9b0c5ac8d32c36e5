-- uses: collection_targets, ok_calls
SELECT manifest_id, source, name, max(collected_at) AS last_success,
       (epoch_us(TIMESTAMP '2025-03-03 12:00:00') - epoch_us(last_success)) / 1e6 AS lag_seconds,
       last_success IS NULL OR lag_seconds > if(source = 'google_places', 7 * 86400, 1800) AS stale
FROM collection_targets
LEFT JOIN (SELECT * FROM ok_calls WHERE utc <= TIMESTAMP '2025-03-03 12:00:00') USING (manifest_id, source, name)
GROUP BY manifest_id, source, name
