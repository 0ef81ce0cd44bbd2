-- The distance from every populated area with a centroid to every gym.
WITH point_pairs AS (
    SELECT census_block_group, a.longitude, a.latitude, place_id, gym_type,
           g.longitude AS lon2, g.latitude AS lat2
    FROM {{scored_areas}} a, {{gym_directory}} g
)
SELECT census_block_group, place_id, gym_type, meters FROM {{measured_pairs}}
