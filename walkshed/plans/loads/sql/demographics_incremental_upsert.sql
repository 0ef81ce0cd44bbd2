-- A run takes a row exactly if no earlier run was offered one that is as new.
WITH offered AS {{usable_revisions}}
SELECT * EXCLUDE (households, loaded_at)
FROM offered r
WHERE updated_at > ALL (
    SELECT updated_at FROM offered WHERE loaded_at < date_trunc('quarter', r.loaded_at))
QUALIFY rank() OVER (PARTITION BY census_block_group ORDER BY updated_at DESC, update_id DESC) = 1
