-- needs: stg_weather, coastal_region
SELECT DISTINCT ON (region) region, sea_state AS dominant_sea_state
FROM stg_weather JOIN coastal_region USING (latitude, longitude)
GROUP BY region, sea_state
ORDER BY count(*) DESC, sea_state
