WITH cut AS (
    SELECT file_name, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts
    FROM population_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), unquoted AS (
    SELECT file_name, len(parts) = 7 AND array_to_string(parts, ',') = line_text AS shaped,
           [trim(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), ' ') FOR p IN parts] AS f
    FROM cut
), judged AS (
    SELECT file_name, f,
           CASE WHEN NOT shaped THEN 'bad_shape'
                WHEN NOT regexp_full_match(f[1], '\d{8}') OR try_strptime(f[1], '%Y%m%d') IS NULL
                     OR NOT regexp_full_match(f[2], '\d\d?') OR try_cast(f[2] AS INT) > 23 THEN 'bad_time'
                WHEN f[3] = '' THEN 'no_area'
                WHEN NOT list_bool_and([c IN ('', '*') OR regexp_full_match(c, '\d+') AND try_cast(c AS BIGINT) NOTNULL
                                        FOR c IN f[5:7]]) THEN 'bad_count'
                ELSE 'ok' END AS status
    FROM unquoted
    WHERE f[1] <> 'base_date'
)
SELECT file_name, status, try_strptime(f[1], '%Y%m%d')::DATE AS base_date, try_cast(f[2] AS BIGINT) AS base_hour,
       f[3] AS area_id, nullif(f[4], '') AS area_name, try_cast(f[5] AS BIGINT) AS population_total,
       try_cast(f[6] AS BIGINT) AS male_count, try_cast(f[7] AS BIGINT) AS female_count
FROM (SELECT file_name, status, CASE WHEN status = 'ok' THEN f END AS f FROM judged)
