-- needs: vessel_efficiency
WITH hulls AS (
    SELECT ship_type, reporting_period, hull_type, count(DISTINCT imo_number) AS vessel_count,
           avg(co2_kg_per_nm) AS avg_co2_kg_per_nm,
           1000 * sum(total_co2_emissions_mt) / sum(distance_travelled_nm) AS pooled_co2_kg_per_nm
    FROM vessel_efficiency
    WHERE distance_travelled_nm > 0
    GROUP BY ALL
)
SELECT *, avg_co2_kg_per_nm / nullif(
           max(avg_co2_kg_per_nm) FILTER (hull_type = 'Conventional') OVER (PARTITION BY ship_type, reporting_period), 0
       ) AS ratio_to_conventional
FROM hulls
