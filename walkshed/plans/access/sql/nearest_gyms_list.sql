WITH ranked AS (
    SELECT census_block_group, place_id, meters AS distance_meters,
           row_number() OVER (PARTITION BY census_block_group ORDER BY meters, place_id) AS gym_rank
    FROM {{area_gym_distances}}
    QUALIFY gym_rank <= 5
)
SELECT census_block_group, gym_rank, place_id, display_name, gym_type, distance_meters
FROM ranked JOIN {{gym_directory}} USING (place_id)
