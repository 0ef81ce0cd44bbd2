WITH point_pairs AS (
    SELECT line_id, census_block_group, place_id, is_closed, a.longitude, a.latitude,
           c.longitude AS lon2, c.latitude AS lat2
    FROM {{classified_changes}} c, {{scored_areas}} a
    WHERE op = 'upsert' AND is_located AND is_fitness
)
SELECT line_id, census_block_group, place_id, is_closed, meters AS distance_meters
FROM {{measured_pairs}}
WHERE meters <= 1609
