SELECT census_block_group, place_id, meters AS distance_meters, meters <= 804 AS within_half_mile
FROM {{area_gym_distances}}
WHERE meters <= 1609
