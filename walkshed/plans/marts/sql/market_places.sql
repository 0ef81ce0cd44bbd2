-- Every located row of places, repeats included, once for each market whose box holds it.
SELECT market_id, p.*
FROM {{flat_places}} p
JOIN markets ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
WHERE is_located
