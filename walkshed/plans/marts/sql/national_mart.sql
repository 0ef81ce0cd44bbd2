SELECT * EXCLUDE (longitude, latitude)
         REPLACE (demand_score::DOUBLE AS demand_score,
                  opportunity_score::DOUBLE AS opportunity_score)
FROM {{rated_areas}}
