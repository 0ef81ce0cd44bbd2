WITH wanted AS (
    SELECT census_block_group,
           unnest(['Traditional Gym', 'Boutique Fitness', 'Sports Facility', 'Other Fitness'])
               AS gym_type
    FROM {{scored_areas}}
)
SELECT census_block_group, gym_type, count(*) FILTER (meters <= 804) AS gyms_within_half_mile,
       count(*) FILTER (meters <= 1609) AS gyms_within_1_mile, min(meters) AS nearest_meters
FROM wanted LEFT JOIN {{area_gym_distances}} USING (census_block_group, gym_type)
GROUP BY ALL
