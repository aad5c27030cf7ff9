-- needs: forecast_entries
WITH totals AS (
    SELECT response_id, count(*) AS entries, count(forecast_time) AS timed, min(forecast_time) AS earliest,
           max(forecast_time) AS latest, count(*) - count(wave_height_m) AS waveless
    FROM forecast_entries
    GROUP BY ALL
)
SELECT response_id, latitude, longitude,
       CASE WHEN json_type(if(json_valid(payload), payload, NULL)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN entries IS NULL THEN 'empty' WHEN timed < entries THEN 'bad_time' ELSE 'loaded' END AS outcome,
       ifnull(entries, 0)::INTEGER AS entry_count, if(timed = entries, earliest, NULL) AS first_time,
       if(timed = entries, latest, NULL) AS last_time,
       if(timed = entries, waveless, NULL)::INTEGER AS missing_wave_count
FROM forecast_responses LEFT JOIN totals USING (response_id)
