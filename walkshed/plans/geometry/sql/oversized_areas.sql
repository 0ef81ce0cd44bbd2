WITH sizes AS (
    SELECT census_block_group, size * pow(111.19508, 2) * cos(radians(latitude)) AS area_km2
    FROM {{valid_boundaries}}
)
SELECT *, median(area_km2) OVER (PARTITION BY census_block_group[:5]) AS county_median_km2,
       area_km2 > 10 * county_median_km2 AS is_oversized
FROM sizes
