-- needs: report_headlines
SELECT row_number() OVER (ORDER BY vessel_name, imo_number, ship_type, reporting_period, total_co2_emissions_mt)
       AS list_no, *
FROM report_headlines
QUALIFY list_no BETWEEN 51 AND 100
