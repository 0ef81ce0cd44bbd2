SELECT census_block_group, place_id AS nearest_place_id, display_name AS nearest_gym_name,
       gym_type AS nearest_gym_type, distance_meters AS distance_to_nearest_gym_meters,
       floor(distance_meters * 0.0621371 + 0.5) / 100 AS distance_to_nearest_gym_miles
FROM {{scored_areas}}
LEFT JOIN (SELECT * FROM {{nearest_gyms_list}} WHERE gym_rank = 1) USING (census_block_group)
