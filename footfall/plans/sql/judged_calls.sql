-- Every delivered call with its outcome.
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'ok'
            ELSE 'bad_body' END AS outcome,
       make_timestamp(epoch_us(collected_at)) AS utc
FROM api_responses
