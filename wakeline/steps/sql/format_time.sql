-- needs: stg_weather
SELECT forecast_time, strftime(forecast_time, '%Y-%m-%d %H:%M:%S') AS printed FROM stg_weather
