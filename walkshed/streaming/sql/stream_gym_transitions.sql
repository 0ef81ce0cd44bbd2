WITH steps AS (
    SELECT place_id, updated_at, line_id, op = 'upsert' AND is_gym AS now_gym,
           coalesce(lag(now_gym) OVER (PARTITION BY place_id ORDER BY updated_at, line_id),
                    place_id IN (SELECT place_id FROM {{gym_directory}})) AS was_gym
    FROM {{classified_changes}}
)
SELECT place_id, count(*) FILTER (now_gym) AS openings, count(*) FILTER (was_gym) AS closings,
       last(now_gym ORDER BY updated_at, line_id) AS is_gym, max(updated_at) AS last_flip_at
FROM steps
WHERE now_gym != was_gym
GROUP BY place_id
