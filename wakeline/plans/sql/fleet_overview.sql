-- needs: vessel_efficiency
-- Rounding to 11 places first removes the noise of doubles, so that halves are exact. Ranks print with
-- all their digits, so their mean is rounded in integers.
SELECT ship_type, hull_type, reporting_period,
       count(DISTINCT imo_number) AS vessel_count,
       count(DISTINCT imo_number) FILTER (is_registry_design) AS registry_vessel_count,
       count(DISTINCT imo_number) FILTER (has_x_bow) AS x_bow_vessel_count,
       round(sum(total_co2_emissions_mt::DECIMAL(28, 6)))::DOUBLE AS total_co2_mt,
       round(favg(total_co2_emissions_mt)::DECIMAL(38, 8), 1)::DOUBLE AS avg_co2_per_vessel_mt,
       round(favg(co2_kg_per_nm)::DECIMAL(38, 11), 2)::DOUBLE AS avg_co2_kg_per_nm,
       round(median(co2_kg_per_nm)::DECIMAL(38, 11), 2)::DOUBLE AS median_co2_kg_per_nm,
       round(sum(total_fuel_consumption_mt::DECIMAL(28, 6)))::DOUBLE AS total_fuel_mt,
       round(favg(fuel_kg_per_nm)::DECIMAL(38, 11), 2)::DOUBLE AS avg_fuel_kg_per_nm,
       round(sum(distance_travelled_nm::DECIMAL(28, 6)))::DOUBLE AS total_distance_nm,
       round(favg(average_speed_knots)::DECIMAL(38, 11), 1)::DOUBLE AS avg_speed_knots,
       round(sum(time_at_sea_hours::DECIMAL(28, 6)))::DOUBLE AS total_time_at_sea_hours,
       round(favg(eeoi)::DECIMAL(38, 11), 6)::DOUBLE AS avg_eeoi,
       (floor(2000 * sum(efficiency_rank_pct::VARCHAR::DECIMAL(38, 20)))::HUGEINT + count(*)) // (2 * count(*)) / 1e3
           AS avg_efficiency_rank
FROM vessel_efficiency
WHERE distance_travelled_nm > 0
GROUP BY ALL
