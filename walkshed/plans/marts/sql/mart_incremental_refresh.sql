WITH revised AS {{demographics_full_refresh}}, figures AS (
    SELECT * EXCLUDE (update_id, updated_at) FROM revised
    UNION ALL BY NAME
    SELECT * EXCLUDE (pct_prime_gym_age) FROM {{demographics_staging}}
    ANTI JOIN revised USING (census_block_group)
), mart_areas AS (
    SELECT 0 AS market_id, * FROM {{demand_rules}}
), merged AS {{places_merge}}, mart_gyms AS (
    WITH place_rows AS (SELECT * FROM merged)
    SELECT 0 AS market_id, * FROM {{place_rules}} WHERE is_gym
)
SELECT * EXCLUDE (market_id, longitude, latitude)
         REPLACE (demand_score::DOUBLE AS demand_score,
                  opportunity_score::DOUBLE AS opportunity_score)
FROM {{mart_rules}}
