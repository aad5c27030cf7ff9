-- needs: stg_positions
SELECT * FROM stg_positions WHERE received_at IS NOT NULL
