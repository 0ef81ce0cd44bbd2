SELECT market_id, census_block_group, demand_score::DOUBLE AS demand_score, gyms_within_1_mile,
       gyms_within_half_mile, distance_to_nearest_gym_meters, nearest_gym_name,
       accessibility_rating, is_underserved, opportunity_score::DOUBLE AS opportunity_score,
       opportunity_tier
FROM {{rated_market_areas}}
