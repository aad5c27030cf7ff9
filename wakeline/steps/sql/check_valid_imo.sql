SELECT imo_number, vessel_name FROM raw_emissions WHERE NOT regexp_full_match(imo_number, '[0-9]{7}|[+-][0-9]{6}')
