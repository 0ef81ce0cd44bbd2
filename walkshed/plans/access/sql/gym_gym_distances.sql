-- The distance from every gym to every other.
WITH gyms AS {{gym_directory}}, point_pairs AS (
    SELECT a.place_id, a.longitude, a.latitude, b.place_id AS other_id,
           a.gym_type = b.gym_type AS same_type, b.longitude AS lon2, b.latitude AS lat2
    FROM gyms a JOIN gyms b ON a.place_id != b.place_id
)
SELECT place_id, other_id, same_type, meters FROM {{measured_pairs}}
