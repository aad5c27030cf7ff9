-- needs: stg_weather
WITH steps AS (SELECT latitude, longitude, forecast_time, max(wave_height_m) AS height FROM stg_weather GROUP BY ALL),
marked AS (
    SELECT *, (height < 2.5 AND lag(height) OVER series < 2.5
               AND forecast_time <= lag(forecast_time) OVER series + INTERVAL 6 HOUR) IS NOT TRUE AS opens
    FROM steps
    WINDOW series AS (PARTITION BY latitude, longitude ORDER BY forecast_time)
),
runs AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY latitude, longitude ORDER BY forecast_time) AS run FROM marked
)
SELECT latitude, longitude, min(forecast_time) AS window_start, max(forecast_time) AS window_end,
       count(*) AS step_count,
       max(height) AS max_wave_height_m
FROM runs
GROUP BY latitude, longitude, run
HAVING window_end >= window_start + INTERVAL 6 HOUR
