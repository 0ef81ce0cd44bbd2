SELECT place_id, count(*) FILTER (meters <= 804) AS rivals_within_half_mile,
       count(*) FILTER (meters <= 1609) AS rivals_within_1_mile,
       count(*) FILTER (meters <= 1609 AND same_type) AS same_type_within_1_mile,
       arg_min(other_id, (meters, other_id)) AS nearest_rival_id,
       min(meters) AS nearest_rival_meters
FROM {{gym_directory}} LEFT JOIN {{gym_gym_distances}} USING (place_id)
GROUP BY place_id
