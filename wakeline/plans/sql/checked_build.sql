-- needs: build_marts, quality_report
WITH ancestors(relation, ancestor) AS (VALUES
    ('vessel_efficiency', 'stg_emissions'), ('vessel_efficiency', 'stg_registry'),
    ('fleet_overview', 'stg_emissions'), ('fleet_overview', 'stg_registry'), ('fleet_overview', 'vessel_efficiency'),
    ('vessel_voyages', 'stg_positions'), ('vessel_voyages', 'stg_weather'), ('weather_conditions', 'stg_weather')
),
checked AS (SELECT relation, count(*) FILTER (NOT passed) AS failed FROM quality_report GROUP BY relation),
held AS (
    SELECT DISTINCT a.relation, true AS skipped FROM ancestors a JOIN checked c ON c.relation = ancestor AND failed > 0
)
SELECT relation, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, failed)::INTEGER AS failed_checks
FROM build_marts JOIN checked USING (relation) LEFT JOIN held USING (relation)
