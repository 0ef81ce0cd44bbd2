SELECT * EXCLUDE (households, loaded_at)
FROM {{usable_revisions}}
QUALIFY rank() OVER (PARTITION BY census_block_group ORDER BY updated_at DESC, update_id DESC) = 1
