-- needs: report_headlines
SELECT row_number() OVER (ORDER BY total_co2_emissions_mt DESC, imo_number, vessel_name, ship_type,
       reporting_period)::INTEGER
           AS list_no, *
FROM report_headlines
QUALIFY list_no <= 100
