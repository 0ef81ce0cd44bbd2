WITH areas AS {{scored_areas}}, merged AS {{places_merge}}, gyms AS (
    WITH place_rows AS (SELECT * FROM merged)
    SELECT longitude AS lon2, latitude AS lat2 FROM {{place_rules}} WHERE is_gym
), point_pairs AS (
    SELECT census_block_group, longitude, latitude, lon2, lat2 FROM areas, gyms
), counts AS (
    SELECT census_block_group, count(*) FILTER (meters <= 804) AS walkable,
           count(*) FILTER (meters <= 1609) AS reachable
    FROM areas LEFT JOIN {{measured_pairs}} USING (census_block_group)
    GROUP BY census_block_group
)
SELECT census_block_group, walkable AS gyms_within_half_mile, reachable AS gyms_within_1_mile,
       {{accessibility_rating}} AS accessibility_rating
FROM counts
