WITH released AS (
    SELECT unnest([1, 3]) AS release_no, * FROM {{national_mart}}
    UNION ALL BY NAME
    SELECT 2 AS release_no, * FROM {{mart_incremental_refresh}}
)
SELECT release_no::BIGINT AS release_no, census_block_group, total_population, demand_score,
       gyms_within_half_mile, gyms_within_1_mile, nearest_gym_name, accessibility_rating,
       is_underserved, opportunity_score, opportunity_tier
FROM released
