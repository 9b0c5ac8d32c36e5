-- uses: collection_targets, judged_calls
WITH answers AS (
    SELECT manifest_id, source, name, outcome
    FROM judged_calls
    QUALIFY row_number() OVER (PARTITION BY manifest_id, source, name ORDER BY collected_at DESC, response_id DESC) = 1
), fetched AS (
    SELECT t.*, coalesce(outcome = 'ok', false) AS ok
    FROM collection_targets t LEFT JOIN answers USING (manifest_id, source, name)
)
SELECT manifest_id,
       count(*) FILTER (ok AND source = 'google_places') AS places_ok,
       count(*) FILTER (ok AND source = 'seoul_population') AS population_ok,
       count(*) FILTER (ok) AS n_archived,
       coalesce(list(name ORDER BY ordinal) FILTER (NOT ok), []) AS failed_names,
       CASE WHEN bool_or(NOT ok) THEN 207 ELSE 200 END AS status
FROM target_manifests LEFT JOIN fetched USING (manifest_id)
GROUP BY manifest_id
