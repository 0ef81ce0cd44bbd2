WITH versions AS (
    SELECT * FROM {{usable_revisions}}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY census_block_group, updated_at)
)
SELECT census_block_group, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY census_block_group ORDER BY updated_at) AS valid_to,
       valid_to IS NULL AS is_current, update_id,
       total_population, pop_age_18_54, median_household_income, employed_population
FROM versions
