WITH reach AS (
    SELECT scenario_id, census_block_group, count(*) AS gyms
    FROM {{area_gym_distances}} JOIN score_scenarios ON meters <= walk_radius_m
    GROUP BY ALL
), rescored AS (
    SELECT scenario_id, opportunity_tier AS base_tier, total_population,
           coalesce(gyms, 0) AS walkable,
           cohort_weight * pop_age_18_54
               + income_weight * 0.001 * coalesce(median_household_income, 0)
               + employed_weight * coalesce(employed_population, 0) AS demand_score
    FROM {{rated_areas}} CROSS JOIN score_scenarios
    LEFT JOIN reach USING (scenario_id, census_block_group)
)
SELECT scenario_id, base_tier, scenario_tier, count(*) AS areas,
       sum(total_population)::BIGINT AS total_population
FROM (SELECT *, {{opportunity_tier}} AS scenario_tier FROM rescored)
GROUP BY scenario_id, base_tier, scenario_tier
