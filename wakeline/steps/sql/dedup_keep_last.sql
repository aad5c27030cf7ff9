SELECT DISTINCT ON (mmsi, received_at) * FROM raw_positions ORDER BY seq DESC
