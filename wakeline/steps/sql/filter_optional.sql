-- needs: enrich_with_registry
SELECT * FROM enrich_with_registry WHERE NOT has_x_bow AND reporting_period >= 2019
