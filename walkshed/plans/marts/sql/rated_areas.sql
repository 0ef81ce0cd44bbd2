-- The nationwide mart with centroids and exact scores.
WITH mart_areas AS (SELECT 0 AS market_id, * FROM {{scored_areas}}),
     mart_gyms AS (SELECT 0 AS market_id, * FROM {{gym_directory}})
SELECT * EXCLUDE (market_id) FROM {{mart_rules}}
