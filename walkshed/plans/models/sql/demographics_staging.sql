WITH census_rows AS (
    SELECT * FROM census_age
    LEFT JOIN census_income USING (census_block_group)
    LEFT JOIN census_employment USING (census_block_group)
)
SELECT census_block_group, total_population, pop_age_18_54, median_household_income,
       employed_population,
       if(total_population > 0, 100 * pop_age_18_54 / total_population, 0) AS pct_prime_gym_age
FROM {{census_figures}}
