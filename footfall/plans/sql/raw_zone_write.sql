-- uses: ok_calls
SELECT response_id, source, utc::DATE AS utc_date, strftime(utc, '%H') AS utc_hour,
       'raw/source=' || source || strftime(utc, '/date=%Y-%m-%d/hour=%H/') || regexp_replace(name, '[/ ]', '_', 'g')
           || strftime(utc, '-%Y%m%dT%H%M%SZ.json') AS object_key,
       body
FROM ok_calls
