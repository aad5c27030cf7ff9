-- needs: timed_reports
WITH marked AS (
    SELECT *, (date_diff('second', lag(received_at) OVER (PARTITION BY mmsi ORDER BY received_at, seq),
           received_at) <= 1800)
              IS NOT TRUE AS opens
    FROM timed_reports
),
runs AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mmsi ORDER BY received_at, seq) AS run FROM marked)
SELECT mmsi, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS report_count
FROM runs
GROUP BY mmsi, run
