-- needs: weather_conditions
SELECT row_number() OVER (ORDER BY c.forecast_date DESC, region)::INTEGER AS list_no, region,
       strftime(c.forecast_date, '%Y-%m-%d') AS forecast_date, avg_wave_height_m, max_wave_height_m,
       avg_wind_speed_knots, avg_water_temp_c, dominant_sea_state
FROM weather_conditions c
WHERE contains(upper(region), 'NORWEGIAN')
QUALIFY list_no <= 50
