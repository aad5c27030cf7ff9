-- needs: vessel_efficiency
SELECT owner, reporting_period, count(DISTINCT imo_number) AS vessel_count,
       count(DISTINCT imo_number) FILTER (has_x_bow) AS x_bow_vessel_count, sum(total_co2_emissions_mt) AS total_co2_mt,
       1000 * sum(total_co2_emissions_mt) / sum(distance_travelled_nm) AS co2_kg_per_nm,
       avg(efficiency_rank_pct) AS avg_efficiency_rank
FROM vessel_efficiency JOIN (SELECT DISTINCT imo_number, owner FROM stg_registry WHERE owner IS NOT NULL)
    USING (imo_number)
WHERE reporting_period IS NOT NULL AND distance_travelled_nm > 0
GROUP BY ALL
