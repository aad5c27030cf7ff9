-- needs: stg_weather
WITH placed AS (
    SELECT *, {regions} AS region
    FROM stg_weather
),
tallied AS (SELECT *, count(*) OVER (PARTITION BY region, forecast_date, sea_state) AS alike FROM placed)
SELECT region, forecast_date,
       round(favg(wave_height_m)::DECIMAL(38, 11), 2)::DOUBLE AS avg_wave_height_m,
       round(max(wave_height_m)::DECIMAL(38, 11), 2)::DOUBLE AS max_wave_height_m,
       round(min(wave_height_m)::DECIMAL(38, 11), 2)::DOUBLE AS min_wave_height_m,
       round(favg(wind_speed_ms)::DECIMAL(38, 11), 2)::DOUBLE AS avg_wind_speed_ms,
       round(favg(wind_speed_knots)::DECIMAL(38, 11), 1)::DOUBLE AS avg_wind_speed_knots,
       round(max(wind_speed_ms)::DECIMAL(38, 11), 2)::DOUBLE AS max_wind_speed_ms,
       round(favg(water_temperature_c)::DECIMAL(38, 11), 1)::DOUBLE AS avg_water_temp_c,
       round(favg(current_speed_ms)::DECIMAL(38, 11), 3)::DOUBLE AS avg_current_speed_ms,
       first(sea_state ORDER BY alike DESC, sea_state) AS dominant_sea_state, count(*) AS observation_count
FROM tallied
GROUP BY region, forecast_date
