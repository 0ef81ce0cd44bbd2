SELECT DISTINCT * EXCLUDE (is_located, is_closed, display_name, gym_type, is_fitness, is_gym)
FROM {{flat_places}}
WHERE longitude BETWEEN -122.52 AND -122.35 AND latitude BETWEEN 37.70 AND 37.84
