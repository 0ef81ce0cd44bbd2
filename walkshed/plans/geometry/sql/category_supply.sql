WITH supply AS (
    SELECT census_block_group[:5] AS county_code,
           coalesce(lower(basic_category), 'unknown') AS category,
           count(DISTINCT place_id) AS place_count
    FROM {{place_area_assignment}} JOIN {{flat_places}} USING (place_id)
    WHERE matches > 0 AND NOT is_closed
    GROUP BY ALL
), residents AS (
    SELECT census_block_group[:5] AS county_code, sum(total_population)::BIGINT AS residents
    FROM {{scored_areas}}
    GROUP BY ALL
)
SELECT county_code, category, place_count, coalesce(residents, 0) AS county_population,
       10000 * place_count / residents AS per_10000_residents
FROM supply LEFT JOIN residents USING (county_code)
