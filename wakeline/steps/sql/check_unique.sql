-- needs: duplicate_registry_imos
SELECT imo_number, registry_rows AS row_count FROM duplicate_registry_imos
