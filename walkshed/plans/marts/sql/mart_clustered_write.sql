SELECT state, county, opportunity_tier, count(*) AS areas,
       sum(total_population)::BIGINT AS total_population,
       min(census_block_group) AS first_area, max(census_block_group) AS last_area
FROM {{rated_areas}}
GROUP BY state, county, opportunity_tier
