-- needs: forecast_entries
SELECT * FROM forecast_entries QUALIFY bool_and(forecast_time IS NOT NULL) OVER (PARTITION BY response_id)
