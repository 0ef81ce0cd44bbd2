SELECT census_block_group, opportunity_tier, total_population, gyms_within_half_mile,
       gyms_within_1_mile, distance_to_nearest_gym_miles, accessibility_rating,
       median_household_income, opportunity_score::DOUBLE AS opportunity_score
FROM {{shown_areas}}
