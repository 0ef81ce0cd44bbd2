-- Each boundary with its status, size and centroid.
WITH triangles AS (
    SELECT *, ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS size FROM {{boundary_edges}}
), rings AS (
    SELECT census_block_group, abs(sum(size)) * if(ring_no = 1, 1, -1) AS weight,
           x0 + sum(size * (x1 - x0 + x2 - x0)) / 3 / sum(size) AS x,
           y0 + sum(size * (y1 - y0 + y2 - y0)) / 3 / sum(size) AS y
    FROM triangles
    GROUP BY census_block_group, part_no, ring_no, x0, y0
    HAVING abs(sum(size)) >= 1e-14
), masses AS (
    SELECT census_block_group, sum(weight) AS size,
           sum(weight * x) / sum(weight) AS longitude, sum(weight * y) / sum(weight) AS latitude
    FROM rings
    GROUP BY ALL
)
SELECT *, flatten(flatten(parts)) AS positions,
       CASE
           WHEN coalesce(geometry, '') = '' THEN 'missing'
           WHEN parts IS NULL OR list_count(parts) < len(parts) OR len(list_filter(
               positions, lambda p: len(p) != 2 OR p[1] + p[2] IS NULL)) > 0 THEN 'unreadable'
           WHEN len(parts) = 0 OR len(list_filter(parts, lambda part: len(part) = 0)) > 0
               OR len(list_filter(flatten(parts), lambda r: len(r) < 4 OR r[1] != r[-1])) > 0
               THEN 'bad_ring'
           WHEN len(list_filter(positions, lambda p: abs(p[1]) > 180 OR abs(p[2]) > 90)) > 0
               THEN 'out_of_range'
           WHEN coalesce(size, 0) < 1e-12 THEN 'no_area'
           ELSE 'valid'
       END AS status
FROM {{parsed_boundaries}} LEFT JOIN masses USING (census_block_group)
