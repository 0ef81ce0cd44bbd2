WITH edges AS MATERIALIZED (
    SELECT * FROM {{boundary_edges}} SEMI JOIN {{valid_boundaries}} USING (census_block_group)
), points AS (
    SELECT DISTINCT place_id, longitude, latitude, is_located FROM {{flat_places}}
), rings_around AS (
    SELECT place_id, census_block_group, part_no, ring_no
    FROM points JOIN edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE is_located AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) & 1 = 1
), parts_around AS (
    SELECT place_id, census_block_group, part_no FROM rings_around GROUP BY ALL
    HAVING max(ring_no) = 1
)
SELECT place_id, min(census_block_group) AS census_block_group,
       count(DISTINCT census_block_group) AS matches
FROM points LEFT JOIN parts_around USING (place_id)
GROUP BY place_id
