-- needs: valid_positions
SELECT * FROM valid_positions
