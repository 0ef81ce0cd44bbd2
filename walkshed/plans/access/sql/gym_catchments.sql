SELECT place_id, gym_type, count(census_block_group) AS areas,
       coalesce(sum(total_population), 0)::BIGINT AS total_population,
       coalesce(sum(demand_score), 0)::DOUBLE AS total_demand,
       max(distance_to_nearest_gym_meters) AS farthest_meters
FROM {{gym_directory}}
LEFT JOIN {{nearest_gym}} ON place_id = nearest_place_id
LEFT JOIN {{scored_areas}} USING (census_block_group)
GROUP BY place_id, gym_type
