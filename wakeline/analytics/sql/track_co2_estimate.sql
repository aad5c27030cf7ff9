-- needs: track_steps, efficiency_year_over_year
SELECT received_at::DATE AS traffic_date, floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon,
       sum(miles) AS distance_nm, ifnull(sum(miles) FILTER (intensity IS NOT NULL), 0) AS rated_distance_nm,
       ifnull(sum(miles * intensity), 0) AS co2_kg
FROM track_steps
LEFT JOIN (
    SELECT imo_number, arg_max(co2_kg_per_nm, reporting_period) AS intensity FROM efficiency_year_over_year GROUP BY ALL
) USING (imo_number)
WHERE is_leg
GROUP BY ALL
