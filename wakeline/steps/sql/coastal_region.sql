-- needs: stg_weather
SELECT DISTINCT latitude, longitude, {regions} AS region FROM stg_weather
