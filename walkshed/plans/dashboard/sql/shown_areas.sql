-- The areas that the default filters show.
SELECT * FROM {{flagged_areas}} WHERE shown
