WITH mart AS {{rated_areas}}, point_pairs AS (
    SELECT served.* REPLACE (site.census_block_group AS census_block_group),
           site.longitude AS lon2, site.latitude AS lat2
    FROM mart site, mart served
), served AS (
    SELECT *, meters <= 804 AND gyms_within_half_mile = 0 AS newly_walkable
    FROM {{measured_pairs}}
    WHERE meters <= 1609
)
SELECT census_block_group, sum(total_population)::BIGINT AS population_within_1_mile,
       sum(if(newly_walkable, total_population, 0))::BIGINT AS newly_walkable_population,
       sum(if(newly_walkable, demand_score, 0))::DOUBLE AS newly_walkable_demand,
       count(*) FILTER (is_underserved AND (meters <= 804 OR gyms_within_1_mile + 1 > 1))
           AS underserved_resolved
FROM served
GROUP BY census_block_group
