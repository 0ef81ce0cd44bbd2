-- One mart per market_id, from the surrounding statement's mart_areas and mart_gyms.
WITH point_pairs AS (
    SELECT market_id, census_block_group, a.longitude, a.latitude, place_id,
           g.longitude AS lon2, g.latitude AS lat2
    FROM mart_areas a JOIN mart_gyms g USING (market_id)
), measured AS (
    SELECT market_id, census_block_group,
           count(*) FILTER (meters <= 804) AS half, count(*) FILTER (meters <= 1609) AS mile,
           min(meters) AS nearest_meters, arg_min(place_id, (meters, place_id)) AS place_id
    FROM {{measured_pairs}}
    GROUP BY market_id, census_block_group
), counted AS (
    SELECT a.*, coalesce(half, 0) AS walkable, coalesce(mile, 0) AS reachable, nearest_meters,
           display_name, gym_type
    FROM mart_areas a
    LEFT JOIN measured USING (market_id, census_block_group)
    LEFT JOIN mart_gyms USING (market_id, place_id)
    WHERE market_id IN (SELECT market_id FROM mart_gyms)
)
SELECT * EXCLUDE (walkable, reachable, nearest_meters, display_name, gym_type),
       reachable AS gyms_within_1_mile, walkable AS gyms_within_half_mile,
       nearest_meters AS distance_to_nearest_gym_meters,
       round(nearest_meters * 0.000621371, 2) AS distance_to_nearest_gym_miles,
       display_name AS nearest_gym_name, gym_type AS nearest_gym_type,
       {{accessibility_rating}} AS accessibility_rating,
       is_high_demand_area AND walkable = 0 AND reachable <= 1 AS is_underserved,
       demand_score * if(is_high_demand_area AND walkable = 0, 2.0, if(reachable <= 1, 1.5, 1.0))
           AS opportunity_score,
       {{opportunity_tier}} AS opportunity_tier
FROM counted
