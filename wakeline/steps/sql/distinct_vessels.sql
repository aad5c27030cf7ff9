-- needs: stg_emissions
SELECT ship_type, reporting_period, count(DISTINCT imo_number) AS vessel_count FROM stg_emissions GROUP BY ALL
