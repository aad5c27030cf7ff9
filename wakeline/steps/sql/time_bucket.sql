SELECT received_at, date_trunc('minute', received_at) AS bucket_start FROM raw_positions
