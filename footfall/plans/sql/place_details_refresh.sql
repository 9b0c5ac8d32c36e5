-- uses: place_details_plan, judged_calls
WITH answers AS (
    SELECT name AS place_id, outcome, CASE outcome WHEN 'ok' THEN body ->> 'id' END AS described_id
    FROM judged_calls
    WHERE source = 'place_details' AND name IN (SELECT place_id FROM place_details_plan)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY collected_at DESC, response_id DESC) = 1
), versions AS (
    SELECT place_id, updated_at FROM dim_place
    UNION ALL
    SELECT described_id, TIMESTAMPTZ '2025-03-03 12:00:00+00' FROM answers
)
SELECT place_id, last_refreshed, coalesce(outcome, 'no_response') AS outcome, max(updated_at) AS updated_at
FROM place_details_plan LEFT JOIN answers USING (place_id) JOIN versions USING (place_id)
GROUP BY ALL
