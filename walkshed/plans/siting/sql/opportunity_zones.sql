WITH members AS MATERIALIZED (
    SELECT census_block_group AS id, total_population, opportunity_score, positions
    FROM {{rated_areas}} JOIN {{valid_boundaries}} USING (census_block_group)
    WHERE opportunity_tier = 'High Opportunity'
), corners AS (
    SELECT id, unnest(positions) AS corner FROM members
), links AS MATERIALIZED (
    SELECT DISTINCT one.id AS a, other.id AS b FROM corners one JOIN corners other USING (corner)
)
SELECT id AS census_block_group, group_id AS zone_id, count(*) OVER whole AS zone_areas,
       (sum(total_population) OVER whole)::BIGINT AS zone_population,
       (sum(opportunity_score) OVER whole)::DOUBLE AS zone_score
FROM members JOIN {{linked_groups}} USING (id)
WINDOW whole AS (PARTITION BY group_id)
