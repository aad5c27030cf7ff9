-- needs: vessel_efficiency
WITH vessels AS (
    SELECT ship_type, reporting_period, imo_number, min(co2_g_per_dwt_nm) AS grams
    FROM vessel_efficiency
    WHERE co2_g_per_dwt_nm IS NOT NULL
    GROUP BY ALL
)
SELECT ship_type, reporting_period, side,
       row_number() OVER (
           PARTITION BY ship_type, reporting_period, side ORDER BY if(side = 'best', grams, -grams), imo_number
       )::INTEGER AS place,
       imo_number, grams AS co2_g_per_dwt_nm
FROM vessels, unnest(['best', 'worst']) AS sides(side)
QUALIFY place <= 10
