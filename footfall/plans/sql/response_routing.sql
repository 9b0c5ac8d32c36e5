-- uses: judged_calls
SELECT DISTINCT response_id, source, name, outcome,
       CASE WHEN outcome <> 'ok'
            THEN coalesce(regexp_replace(error, 'FAKEKEY[A-Za-z0-9]*', '***', 'g'), outcome) END AS error
FROM judged_calls
