-- needs: fixes
SELECT received_at::DATE AS traffic_date, floor(latitude * 8)::INTEGER AS cell_lat,
       floor(longitude * 8)::INTEGER AS cell_lon,
       count(*) AS fix_count, count(DISTINCT mmsi) AS vessel_count,
       avg(speed_knots) FILTER (speed_knots >= 0 AND speed_knots < 102.3) AS avg_speed_knots
FROM fixes
GROUP BY ALL
