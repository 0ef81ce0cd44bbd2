WITH mart_areas AS (
    SELECT 0 AS market_id, * FROM {{scored_areas}}
    WHERE state = 'CA' AND county = 'San Francisco County'
), mart_gyms AS (
    SELECT 0 AS market_id, * FROM {{gym_directory}}
    SEMI JOIN {{city_places_staging}} USING (place_id)
)
SELECT * EXCLUDE (market_id, longitude, latitude)
         REPLACE (demand_score::DOUBLE AS demand_score,
                  opportunity_score::DOUBLE AS opportunity_score)
FROM {{mart_rules}}
