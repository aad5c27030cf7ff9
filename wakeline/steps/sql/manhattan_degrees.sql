-- needs: nearest_join
SELECT mmsi, received_at, abs(latitude - forecast_latitude) + abs(longitude - forecast_longitude) AS degrees
FROM nearest_join
