-- needs: valid_positions
SELECT DISTINCT ON (mmsi, date_trunc('minute', received_at)) * FROM valid_positions ORDER BY received_at DESC, seq DESC
