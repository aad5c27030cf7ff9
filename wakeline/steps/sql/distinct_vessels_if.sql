-- needs: vessel_efficiency
SELECT ship_type, reporting_period, count(DISTINCT imo_number) FILTER (has_x_bow) AS x_bow_vessel_count
FROM vessel_efficiency
GROUP BY ALL
