-- uses: ok_calls
-- Each element of the population payloads, with its time and counts where they are readable.
WITH elements AS (
    SELECT response_id, name, collected_at, (generate_subscripts(records, 1) - 1)::INT AS position,
           unnest(records) AS record
    FROM (SELECT *, json_extract(body, '$.rows[*]') AS records FROM ok_calls WHERE source = 'seoul_population')
), texts AS (
    SELECT *, record ->> 'base_time' AS time_text,
           ['min_population', 'max_population', 'population_total', 'male_count', 'female_count',
            'age_10', 'age_20', 'age_30', 'age_40', 'age_50', 'age_60_plus'] AS count_names,
           [json_extract_string(record, n) FOR n IN count_names] AS count_texts
    FROM elements
)
SELECT *, record ->> 'area_id' AS area_id,
       CASE WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)'
            THEN try_cast(regexp_replace(time_text, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS base_time,
       [CASE WHEN regexp_full_match(t, '[0-9]+') THEN try_cast(t AS BIGINT) END FOR t IN count_texts] AS counts
FROM texts
