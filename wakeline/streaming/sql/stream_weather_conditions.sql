-- needs: fetched_forecasts
WITH newest AS (
    SELECT DISTINCT ON (latitude, longitude, forecast_time) * FROM fetched_forecasts
    ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
),
placed AS (
    SELECT *, {regions} AS region
    FROM newest
)
SELECT region, forecast_time::DATE::TIMESTAMP AS forecast_date, count(*) AS observation_count,
       avg(wave_height_m) AS avg_wave_height_m, max(wave_height_m) AS max_wave_height_m,
       max(wind_speed_ms) AS max_wind_speed_ms
FROM placed
GROUP BY ALL
