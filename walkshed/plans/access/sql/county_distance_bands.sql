WITH areas AS (
    SELECT census_block_group[:5] AS county_code, total_population AS people,
           distance_to_nearest_gym_meters AS meters,
           2 * sum(people) OVER (PARTITION BY county_code ORDER BY meters NULLS LAST)
               >= sum(people) FILTER (meters IS NOT NULL) OVER (PARTITION BY county_code)
               AS holds_half
    FROM {{nearest_gym}} JOIN {{scored_areas}} USING (census_block_group)
)
SELECT county_code,
       sum(if(meters <= 804, people, 0))::BIGINT AS pop_within_half_mile,
       sum(if(meters > 804 AND meters <= 1609, people, 0))::BIGINT AS pop_half_to_1_mile,
       sum(if(meters > 1609, people, 0))::BIGINT AS pop_beyond_1_mile,
       sum(if(meters IS NULL, people, 0))::BIGINT AS pop_unknown,
       min(meters) FILTER (holds_half) AS median_distance_meters
FROM areas
GROUP BY county_code
