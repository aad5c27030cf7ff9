-- needs: stg_emissions
WITH reports AS (
    SELECT imo_number, ship_type, reporting_period,
           total_co2_emissions_mt * 1000 / distance_travelled_nm AS co2_kg_per_nm
    FROM stg_emissions
    WHERE distance_travelled_nm > 0
),
fenced AS (
    SELECT *, quantile_cont(co2_kg_per_nm, 0.25) OVER peers AS q1, quantile_cont(co2_kg_per_nm, 0.75) OVER peers AS q3
    FROM reports
    WINDOW peers AS (PARTITION BY ship_type, reporting_period)
)
SELECT *, if(co2_kg_per_nm < q1, 'low', 'high') AS side
FROM fenced
WHERE co2_kg_per_nm NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
