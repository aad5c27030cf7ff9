SELECT loaded_at::DATE AS load_date, date_diff('hour', received_at, loaded_at) AS delay_hours,
       count(*) AS row_count, count(DISTINCT mmsi) AS vessel_count
FROM raw_positions
GROUP BY ALL
