-- needs: classified_messages
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS capture_start, count(DISTINCT seq) AS message_count,
       count(DISTINCT (mmsi, received_at)) AS position_count, count(DISTINCT mmsi) AS vessel_count
FROM classified_messages
WHERE rejection IS NULL
GROUP BY ALL
