-- needs: stg_weather
-- Every forecast once for each hour that it reaches.
SELECT *, date_trunc('hour', forecast_time) + to_hours(shift) AS report_hour
FROM stg_weather, range(-5, 6) AS shifts(shift)
