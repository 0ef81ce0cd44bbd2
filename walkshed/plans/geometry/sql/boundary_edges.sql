-- Every edge of every ring. Ring 1 of a part is its outer ring.
WITH parts AS (
    SELECT census_block_group, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no
    FROM {{parsed_boundaries}}
), rings AS (
    SELECT * EXCLUDE (part), unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no
    FROM parts
), edges AS (
    SELECT * EXCLUDE (ring), ring[1] AS origin, unnest(ring) AS a, unnest(ring[2:]) AS b,
           generate_subscripts(ring, 1) AS edge_no
    FROM rings
)
SELECT census_block_group, part_no, ring_no, edge_no, origin[1] AS x0, origin[2] AS y0,
       a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM edges
WHERE b IS NOT NULL
