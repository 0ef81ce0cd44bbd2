WITH listings AS (SELECT * FROM {{flat_places}} WHERE is_gym), mart_areas AS (
    SELECT 0 AS market_id, * FROM {{scored_areas}}
), mart_gyms AS (
    SELECT 0 AS market_id, * FROM {{gym_directory}}
    WHERE place_id NOT IN (SELECT place_id FROM {{repeated_listings}} WHERE place_id != survivor_id)
)
SELECT census_block_group, listed.gyms_within_half_mile, listed.gyms_within_1_mile,
       kept.gyms_within_half_mile AS distinct_within_half_mile,
       kept.gyms_within_1_mile AS distinct_within_1_mile,
       listed.opportunity_tier AS listed_tier, kept.opportunity_tier AS distinct_tier
FROM {{rated_areas}} listed JOIN {{mart_rules}} kept USING (census_block_group)
WHERE kept.gyms_within_1_mile != listed.gyms_within_1_mile
