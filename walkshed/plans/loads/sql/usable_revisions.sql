-- Each distinct revision that names its area and time.
WITH census_rows AS (
    SELECT DISTINCT * FROM demographic_updates
    WHERE census_block_group IS NOT NULL AND updated_at IS NOT NULL
)
SELECT census_block_group, update_id, updated_at, total_population, pop_age_18_54,
       median_household_income, employed_population, b19001e1 AS households, loaded_at
FROM {{census_figures}}
