-- What each row of the surrounding statement's place_rows is.
SELECT *,
       coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS is_located,
       coalesce(lower(operating_status) = 'closed', false) AS is_closed,
       coalesce(common_name, place_name) AS display_name,
       coalesce(MAP {'gym': 'Traditional Gym', 'fitness_studio': 'Boutique Fitness',
                     'sport_fitness_facility': 'Sports Facility'}[lower(basic_category)],
                'Other Fitness') AS gym_type,
       gym_type != 'Other Fitness'
           OR regexp_matches(coalesce(lower(primary_category), ''), 'fitness|gym') AS is_fitness,
       is_located AND is_fitness AND NOT is_closed AS is_gym
FROM place_rows
