SELECT census_block_group, place_id, meters AS distance_meters,
       row_number() OVER (PARTITION BY census_block_group ORDER BY meters, place_id) AS gym_rank
FROM {{area_gym_distances}}
SEMI JOIN {{city_boundaries_staging}} USING (census_block_group)
SEMI JOIN {{city_places_staging}} USING (place_id)
