-- The nationwide mart, and whether the default filters show each area.
SELECT *, distance_to_nearest_gym_miles IS NOT NULL
          AND census_block_group NOT IN ('060750179021', '060750601001') AS shown
FROM {{rated_areas}}
