-- needs: timed_reports
WITH placed AS (
    SELECT *, {regions} AS region
    FROM timed_reports
)
SELECT region, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(15 * back) AS window_start,
       count(DISTINCT seq) AS report_count, count(DISTINCT mmsi) AS vessel_count
FROM placed, range(4) AS slides(back)
GROUP BY ALL
