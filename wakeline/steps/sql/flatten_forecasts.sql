-- needs: fetched_forecasts
SELECT * FROM fetched_forecasts
