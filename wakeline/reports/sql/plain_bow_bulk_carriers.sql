-- needs: vessel_efficiency
WITH latest AS (
    SELECT DISTINCT ON (imo_number) imo_number, vessel_name, ship_type, is_registry_design, has_x_bow, design_type,
           co2_kg_per_nm AS latest_co2_kg_per_nm, efficiency_rank_pct
    FROM vessel_efficiency
    WHERE ship_type = 'Bulk carrier' AND NOT has_x_bow
    ORDER BY reporting_period DESC NULLS FIRST, vessel_name, design_type, co2_kg_per_nm, efficiency_rank_pct
)
SELECT row_number() OVER (ORDER BY vessel_name, imo_number) AS list_no, * FROM latest QUALIFY list_no BETWEEN 6 AND 55
