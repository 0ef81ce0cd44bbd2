SELECT census_block_group, state, county, total_population,
       count(*) FILTER (within_half_mile) AS gyms_within_half_mile,
       count(place_id) AS gyms_within_1_mile
FROM {{scored_areas}} LEFT JOIN {{radius_pairs}} USING (census_block_group)
GROUP BY ALL
