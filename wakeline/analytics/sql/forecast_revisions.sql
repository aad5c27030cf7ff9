-- needs: fetched_forecasts
WITH compared AS (
    SELECT date_diff('hour', date_trunc('hour', fetched_at), date_trunc('hour', forecast_time))::INTEGER AS lead_hours,
           abs(wave_height_m - first_value(wave_height_m) OVER newest) AS revision
    FROM fetched_forecasts
    WHERE wave_height_m IS NOT NULL
    WINDOW newest
        AS (PARTITION BY latitude, longitude, forecast_time ORDER BY fetched_at DESC, response_id DESC, entry_no DESC)
    QUALIFY fetched_at < first_value(fetched_at) OVER newest
)
SELECT lead_hours, count(*) AS comparison_count, avg(revision) AS avg_revision_m, max(revision) AS max_revision_m
FROM compared
GROUP BY lead_hours
