SELECT DISTINCT opportunity_tier, max(total_population) OVER () AS max_population,
       max(distance_to_nearest_gym_miles) OVER () AS max_miles
FROM {{rated_areas}}
