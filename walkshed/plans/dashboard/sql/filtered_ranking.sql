SELECT row_number() OVER (ORDER BY a.opportunity_score DESC, census_block_group) AS score_rank,
       census_block_group, total_population, median_household_income, gyms_within_half_mile,
       distance_to_nearest_gym_miles, opportunity_tier,
       opportunity_score::DOUBLE AS opportunity_score
FROM {{shown_areas}} a
WHERE opportunity_tier IN ('High Opportunity', 'Medium Opportunity')
  AND total_population >= 1000 AND distance_to_nearest_gym_miles <= 10
