-- needs: stg_emissions
SELECT imo_number, vessel_name FROM stg_emissions WHERE NOT regexp_full_match(imo_number, '[0-9]{7}|[+-][0-9]{6}')
