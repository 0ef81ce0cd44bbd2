WITH known AS (
    SELECT * FROM {{usable_revisions}} WHERE updated_at <= TIMESTAMP '2025-01-01'
    UNION ALL BY NAME
    SELECT * FROM {{demographics_staging}}
)
SELECT census_block_group, update_id, total_population, pop_age_18_54, median_household_income,
       employed_population,
       {{demand_score}}::DOUBLE AS demand_score, {{is_high_demand}} AS is_high_demand_area
FROM known SEMI JOIN area_boundaries USING (census_block_group)
QUALIFY total_population > 0 AND rank() OVER (
    PARTITION BY census_block_group ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
