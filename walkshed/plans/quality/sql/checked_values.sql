-- Every checked column of every row of the six models, as text. Repeated source rows are kept.
WITH boundary_rows AS (
    SELECT census_block_group, geometry AS geometry_json, longitude AS geography
    FROM area_boundaries JOIN {{area_centroids}} USING (census_block_group)
), located AS (
    SELECT *, longitude + latitude AS geography FROM {{flat_places}} WHERE is_located
), model_rows AS (
    SELECT 'boundaries' AS model, * FROM boundary_rows
    UNION ALL BY NAME SELECT 'demographics' AS model, * FROM {{demographics_staging}}
    UNION ALL BY NAME SELECT 'places' AS model, * FROM located
    UNION ALL BY NAME SELECT 'gyms' AS model, * FROM located WHERE is_gym
    UNION ALL BY NAME
    SELECT 'demand' AS model, * FROM boundary_rows JOIN {{scored_areas}} USING (census_block_group)
    UNION ALL BY NAME
    SELECT 'mart' AS model, * FROM boundary_rows JOIN {{rated_areas}} USING (census_block_group)
)
SELECT model, column_name, check_name, accepted,
       coalesce(census_block_group, place_id) AS record_id, to_json(r) ->> column_name AS value
FROM model_rows r JOIN {{declared_checks}} USING (model)
