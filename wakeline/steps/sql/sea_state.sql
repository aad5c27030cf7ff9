-- needs: stg_weather
SELECT wave_height_m, sea_state FROM stg_weather
