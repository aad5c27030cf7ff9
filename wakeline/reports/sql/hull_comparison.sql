-- needs: vessel_efficiency
WITH hulls AS (
    SELECT hull_type, count(DISTINCT imo_number) AS vessel_count,
           round(favg(co2_kg_per_nm)::DECIMAL(38, 11), 2)::DOUBLE AS avg_co2_kg_per_nm,
           round(favg(fuel_kg_per_nm)::DECIMAL(38, 11), 2)::DOUBLE AS avg_fuel_kg_per_nm,
           (floor(2000 * sum(efficiency_rank_pct::VARCHAR::DECIMAL(38, 20)))::HUGEINT + count(*))
               // (2 * count(*)) / 1e3
               AS avg_efficiency_rank
    FROM vessel_efficiency
    WHERE distance_travelled_nm > 0
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_co2_kg_per_nm, hull_type)::INTEGER AS list_no, * FROM hulls
