-- The populated areas with centroid and exact demand, from the surrounding statement's figures.
SELECT census_block_group, state, county, total_population, pop_age_18_54,
       100 * pop_age_18_54 / total_population AS pct_prime_gym_age,
       median_household_income, employed_population,
       {{demand_score}} AS demand_score, {{is_high_demand}} AS is_high_demand_area,
       longitude, latitude
FROM (SELECT DISTINCT census_block_group, state, county FROM area_boundaries)
JOIN figures USING (census_block_group)
JOIN {{area_centroids}} USING (census_block_group)
WHERE total_population > 0
