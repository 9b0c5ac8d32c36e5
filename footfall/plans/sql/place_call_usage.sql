-- uses: judged_calls
WITH RECURSIVE paid AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 10 MINUTE, utc) + INTERVAL 7 DAY AS expires
    FROM judged_calls WHERE source IN ('google_places', 'place_details')
),
refills AS (
    SELECT source, name, min(utc) AS utc, min(expires) AS expires FROM paid WHERE outcome = 'ok' GROUP BY source, name
    UNION ALL
    SELECT source, name, min(paid.utc), min(paid.expires)
    FROM refills JOIN paid USING (source, name)
    WHERE paid.outcome = 'ok' AND paid.utc >= refills.expires
    GROUP BY source, name
),
marked AS (
    SELECT *, EXISTS (
        FROM refills r WHERE r.source = c.source AND r.name = c.name AND r.utc < c.utc AND c.utc < r.expires
    ) AS avoidable
    FROM paid c
)
SELECT source, utc::DATE AS utc_date, count(*) AS n_calls, count(DISTINCT name) AS n_targets,
       count(*) FILTER (avoidable) AS n_avoidable, n_avoidable / n_calls AS avoidable_share
FROM marked
GROUP BY source, utc_date
