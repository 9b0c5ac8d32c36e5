-- uses: collection_targets, judged_calls
WITH runs(run, run_time) AS (
    VALUES (1, TIMESTAMPTZ '2025-02-24 12:00:00+00'), (2, TIMESTAMPTZ '2025-03-03 11:50:00+00'),
           (3, TIMESTAMPTZ '2025-03-03 12:00:00+00')
), answered AS (
    SELECT run, run_time, t.*, coalesce(c.outcome, 'no_response') AS answer, c.http_status
    FROM runs CROSS JOIN collection_targets t
    LEFT JOIN judged_calls c
        ON c.manifest_id = t.manifest_id AND c.source = t.source AND c.name = t.name AND c.collected_at <= run_time
    QUALIFY row_number() OVER (
        PARTITION BY run, t.manifest_id, t.ordinal ORDER BY c.collected_at DESC, c.response_id DESC
    ) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run, source, name ORDER BY manifest_id, ordinal) = 1 AS is_first
    FROM answered
), decided AS (
    -- A success of the first run covers the second but, being exactly a week old, not the third.
    SELECT *, bool_or(is_first AND run = 1 AND answer = 'ok') OVER target AS covers_second,
           NOT covers_second AND bool_or(is_first AND run = 2 AND answer = 'ok') OVER target AS covers_third,
           source != 'google_places' OR is_first AND NOT [false, covers_second, covers_third][run] AS called
    FROM ranked
    WINDOW target AS (PARTITION BY source, name)
)
SELECT run_time, manifest_id, ordinal, source, name, if(called, answer, 'skipped') AS outcome,
       if(called, http_status, NULL) AS http_status,
       max(run_time) FILTER (called AND answer = 'ok') OVER (PARTITION BY source, name ORDER BY run) AS last_success
FROM decided
