WITH reach AS (
    SELECT census_block_group, place_id, sum(pop_age_18_54) OVER (PARTITION BY place_id) AS users
    FROM {{scored_areas}} LEFT JOIN {{radius_pairs}} USING (census_block_group)
)
SELECT census_block_group, count(place_id) AS gyms_within_1_mile,
       sum(if(place_id IS NOT NULL AND users > 0, 10000 / users, 0)) AS gyms_per_10000
FROM reach
GROUP BY census_block_group
