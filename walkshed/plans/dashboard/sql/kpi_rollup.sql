SELECT level, coalesce(census_block_group[:digits], 'all') AS code,
       count(*) FILTER (shown) AS shown_areas, shown_areas - count(*) AS filtered_delta,
       sum(if(shown, total_population, 0))::BIGINT AS total_population,
       avg(gyms_within_half_mile) FILTER (shown) AS avg_gyms_half_mile,
       count(*) FILTER (shown AND is_underserved) AS underserved_areas
FROM {{flagged_areas}},
     (VALUES ('tract', 11), ('county', 5), ('state', 2), ('all', NULL)) levels (level, digits)
GROUP BY level, code
