SELECT place_id, latitude, longitude, display_name AS tooltip,
       concat('<b>', display_name, '</b><br>Type: ', gym_type) AS popup
FROM {{gym_directory}}
