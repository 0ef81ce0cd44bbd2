WITH mart AS {{city_mart_build}}
SELECT count(*) AS shown_areas, count(*) - (SELECT count(*) FROM mart) AS filtered_delta,
       coalesce(sum(total_population), 0)::BIGINT AS total_population,
       avg(gyms_within_half_mile) AS avg_gyms_half_mile,
       count(*) FILTER (is_underserved) AS underserved_areas
FROM mart
WHERE distance_to_nearest_gym_miles IS NOT NULL
  AND census_block_group NOT IN ('060750179021', '060750601001')
