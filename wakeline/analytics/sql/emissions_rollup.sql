-- needs: stg_emissions
SELECT (3 - grouping(reporting_period) - grouping(ship_type) - grouping(port_of_registry))::INTEGER AS depth,
       reporting_period, ship_type, port_of_registry, count(*) AS report_count,
       count(DISTINCT imo_number) AS vessel_count,
       sum(total_co2_emissions_mt) AS total_co2_mt, sum(total_fuel_consumption_mt) AS total_fuel_mt,
       sum(co2_at_berth_mt) AS co2_at_berth_mt, sum(co2_between_eu_ports_mt) AS co2_between_eu_ports_mt
FROM stg_emissions
GROUP BY ROLLUP (reporting_period, ship_type, port_of_registry)
HAVING count(*) > 0
