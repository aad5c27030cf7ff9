-- needs: stg_emissions
WITH entries AS (
    SELECT imo_number, ship_type, reporting_period, max(deadweight_tonnes) AS deadweight_tonnes,
           1000 * sum(total_co2_emissions_mt) / sum(distance_travelled_nm) AS co2_kg_per_nm,
           EXISTS (FROM raw_registry r WHERE r.imo_number = e.imo_number AND has_x_bow) AS bow
    FROM stg_emissions e
    WHERE ship_type IS NOT NULL AND reporting_period IS NOT NULL AND distance_travelled_nm > 0 AND deadweight_tonnes > 0
    GROUP BY imo_number, ship_type, reporting_period
)
SELECT DISTINCT ON (own.imo_number, own.ship_type, own.reporting_period)
       own.* EXCLUDE (bow), peer.imo_number AS peer_imo_number, peer.deadweight_tonnes AS peer_deadweight_tonnes,
       peer.co2_kg_per_nm AS peer_co2_kg_per_nm, own.co2_kg_per_nm / peer.co2_kg_per_nm AS intensity_ratio
FROM entries own
LEFT JOIN entries peer
    ON peer.ship_type = own.ship_type AND peer.reporting_period = own.reporting_period AND NOT peer.bow
WHERE own.bow
ORDER BY abs(peer.deadweight_tonnes - own.deadweight_tonnes), peer.imo_number
