-- The surrounding statement's point_pairs, each with the metres from its first point to its second.
SELECT *, 2 * 6371008.8 * asin(least(1, sqrt(
              pow(sin(radians(lat2 - latitude) / 2), 2)
              + cos(radians(latitude)) * cos(radians(lat2))
                * pow(sin(radians(lon2 - longitude) / 2), 2)))) AS meters
FROM point_pairs
WHERE longitude IS NOT NULL AND lon2 IS NOT NULL
