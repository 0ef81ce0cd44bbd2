SELECT accessibility_rating, count(*) AS areas, sum(total_population)::BIGINT AS total_population
FROM {{shown_areas}}
GROUP BY accessibility_rating
