SELECT received_at, loaded_at, abs(date_diff('hour', received_at, loaded_at)) AS hours FROM raw_positions
