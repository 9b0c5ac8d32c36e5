-- uses: ok_calls
SELECT manifest_id, name, lag(collected_at) OVER (PARTITION BY manifest_id, name ORDER BY collected_at) AS gap_start,
       collected_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ok_calls
WHERE source = 'seoul_population'
QUALIFY gap_seconds > 900
