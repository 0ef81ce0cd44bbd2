SELECT * EXCLUDE (longitude, latitude) REPLACE (demand_score::DOUBLE AS demand_score)
FROM {{scored_areas}}
