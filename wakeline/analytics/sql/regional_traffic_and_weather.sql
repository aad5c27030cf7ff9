-- needs: regional_fixes, weather_conditions
WITH traffic AS (
    SELECT region, received_at::DATE AS traffic_date, count(*) AS fix_total, count(DISTINCT mmsi) AS vessels,
           avg(speed_knots) FILTER (speed_knots >= 0.5 AND speed_knots < 102.3) AS avg_moving_speed_knots
    FROM regional_fixes
    GROUP BY ALL
)
SELECT region, traffic_date, ifnull(fix_total, 0) AS fix_count, ifnull(vessels, 0) AS vessel_count,
       avg_moving_speed_knots,
       max_wave_height_m, max_wind_speed_ms, dominant_sea_state
FROM traffic
FULL JOIN (SELECT *, forecast_date::DATE AS traffic_date FROM weather_conditions) USING (region, traffic_date)
