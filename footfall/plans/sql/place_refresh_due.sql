-- uses: collection_targets, ok_calls
SELECT t.name AS query, max(c.collected_at) AS last_success, count(DISTINCT t.manifest_id) AS n_manifests
FROM collection_targets t
LEFT JOIN ok_calls c
    ON c.source = t.source AND c.name = t.name AND c.collected_at <= TIMESTAMPTZ '2025-03-03 12:00:00+00'
WHERE t.source = 'google_places'
GROUP BY t.name
HAVING last_success IS NULL OR last_success <= TIMESTAMPTZ '2025-02-24 12:00:00+00'
