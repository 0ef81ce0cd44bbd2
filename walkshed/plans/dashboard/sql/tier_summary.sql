SELECT opportunity_tier, count(*) AS areas, sum(total_population)::BIGINT AS total_population,
       round_even(avg(opportunity_score), 0)::BIGINT AS avg_opportunity_score
FROM {{shown_areas}}
GROUP BY opportunity_tier
