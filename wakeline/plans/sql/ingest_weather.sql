-- needs: fetched_forecasts
SELECT * EXCLUDE (fetched_at) FROM fetched_forecasts
