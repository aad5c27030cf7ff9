-- needs: stg_emissions
WITH years AS (
    SELECT imo_number, reporting_period,
           1000 * sum(total_co2_emissions_mt) / sum(distance_travelled_nm) AS co2_kg_per_nm
    FROM stg_emissions
    WHERE reporting_period IS NOT NULL AND distance_travelled_nm > 0
    GROUP BY ALL
)
SELECT *, lag(reporting_period) OVER history AS previous_period,
       co2_kg_per_nm / lag(co2_kg_per_nm) OVER history AS ratio_to_previous,
       co2_kg_per_nm / first_value(co2_kg_per_nm) OVER history AS ratio_to_first
FROM years
WINDOW history AS (PARTITION BY imo_number ORDER BY reporting_period)
