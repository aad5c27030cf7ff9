-- needs: stg_emissions
SELECT imo_number, count(*) AS registry_rows, count(DISTINCT r) AS distinct_rows,
       (count(*) - 1) * (SELECT count(*) FROM stg_emissions e WHERE e.imo_number = r.imo_number) AS extra_mart_rows
FROM raw_registry r
WHERE imo_number IS NOT NULL
GROUP BY imo_number
HAVING count(*) > 1
