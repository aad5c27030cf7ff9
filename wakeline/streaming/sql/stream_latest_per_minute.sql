-- needs: timed_reports
SELECT DISTINCT ON (mmsi, minute_start) mmsi, date_trunc('minute', received_at) AS minute_start, received_at, seq,
       imo_number, latitude, longitude, speed_knots, course, heading
FROM timed_reports
ORDER BY received_at DESC, seq DESC
