-- needs: fixes, forecast_hours
SELECT mmsi, received_at, ifnull(candidates, 0) AS candidate_count, max_forecast_time
FROM fixes
LEFT JOIN (
    SELECT mmsi, received_at, count(*) AS candidates, max(forecast_time) AS max_forecast_time
    FROM fixes f JOIN forecast_hours w ON report_hour = date_trunc('hour', received_at)
    WHERE abs(f.latitude - w.latitude) < 2 AND abs(f.longitude - w.longitude) < 2
    GROUP BY ALL
) USING (mmsi, received_at)
