-- needs: stg_weather
SELECT latitude, longitude, min(wave_height_m) AS min_wave_height_m, max(wave_height_m) AS max_wave_height_m,
       count(*) AS observation_count
FROM stg_weather
GROUP BY ALL
