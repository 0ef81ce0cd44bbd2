SELECT census_block_group, update_id, updated_at, total_population,
       {{demand_score}}::DOUBLE AS demand_score, {{is_high_demand}} AS is_high_demand_area
FROM {{demographics_full_refresh}}
WHERE total_population > 0
