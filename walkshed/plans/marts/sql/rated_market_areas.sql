-- Each market's mart with centroids and exact scores.
WITH mart_areas AS (
    SELECT market_id, a.* FROM {{scored_areas}} a JOIN markets USING (state, county)
), mart_gyms AS (
    SELECT DISTINCT * FROM {{market_places}} WHERE is_gym
)
SELECT * FROM {{mart_rules}}
