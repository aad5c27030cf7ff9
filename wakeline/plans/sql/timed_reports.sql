-- needs: valid_positions
SELECT DISTINCT * FROM valid_positions WHERE received_at IS NOT NULL
