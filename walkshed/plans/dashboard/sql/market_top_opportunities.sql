SELECT market_id,
       row_number() OVER (
           PARTITION BY market_id ORDER BY a.opportunity_score DESC, census_block_group
       ) AS score_rank,
       census_block_group, total_population, median_household_income, gyms_within_half_mile,
       distance_to_nearest_gym_miles, opportunity_tier,
       opportunity_score::DOUBLE AS opportunity_score
FROM {{rated_market_areas}} a
WHERE distance_to_nearest_gym_miles IS NOT NULL
  AND census_block_group NOT IN ('060750179021', '060750601001')
QUALIFY score_rank <= 10
