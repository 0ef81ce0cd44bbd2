WITH offered AS (SELECT *, loaded_at < DATE '2024-10-01' AS first_run FROM {{usable_revisions}})
SELECT * EXCLUDE (loaded_at, first_run) REPLACE (if(first_run, NULL, households) AS households)
FROM offered
WHERE first_run OR updated_at > ALL (SELECT updated_at FROM offered WHERE first_run)
QUALIFY rank() OVER (PARTITION BY census_block_group ORDER BY updated_at DESC, update_id DESC) = 1
