WITH areas AS {{scored_areas}}, facilities AS (
    SELECT DISTINCT facility_kind, place_id, longitude AS lon2, latitude AS lat2
    FROM {{flat_places}}, facility_rules
    WHERE is_located AND NOT is_closed AND CASE match_type
        WHEN 'basic_equals' THEN lower(basic_category) = lower(term)
        WHEN 'primary_contains' THEN contains(lower(primary_category), lower(term)) END
), point_pairs AS (
    SELECT census_block_group, longitude, latitude, facilities.* FROM areas, facilities
), counts AS (
    SELECT census_block_group, facility_kind, count(*) FILTER (meters <= 804) AS walkable,
           count(meters) AS reachable
    FROM areas CROSS JOIN (SELECT DISTINCT facility_kind FROM facility_rules)
    LEFT JOIN (SELECT * FROM {{measured_pairs}} WHERE meters <= 1609)
        USING (census_block_group, facility_kind)
    GROUP BY ALL
)
SELECT census_block_group, facility_kind, walkable AS within_half_mile, reachable AS within_1_mile,
       {{accessibility_rating}} AS accessibility_rating
FROM counts
