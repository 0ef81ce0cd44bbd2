SELECT census_block_group, if(s.update_id IS NULL, 'missing', 'stale') AS problem,
       s.update_id AS stored_update_id, n.update_id AS newest_update_id,
       (epoch_us(n.updated_at) - epoch_us(s.updated_at)) // 1000000 AS seconds_behind,
       n.total_population - s.total_population AS population_difference
FROM {{demographics_full_refresh}} n
LEFT JOIN {{demographics_incremental_upsert}} s USING (census_block_group)
WHERE s.update_id IS DISTINCT FROM n.update_id
