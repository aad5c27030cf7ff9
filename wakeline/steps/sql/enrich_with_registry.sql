-- needs: vessel_efficiency
SELECT * EXCLUDE (co2_kg_per_nm, co2_g_per_dwt_nm, fuel_kg_per_nm, efficiency_rank_pct) FROM vessel_efficiency
