WITH edges AS MATERIALIZED (
    SELECT census_block_group, part_no, ring_no, edge_no, round(COLUMNS('^[xy][12]$') * 1e6)::BIGINT
    FROM {{boundary_edges}} SEMI JOIN {{valid_boundaries}} USING (census_block_group)
)
SELECT census_block_group, count(*) AS crossings,
       count(DISTINCT (part_no, ring_no)) AS crossing_rings
FROM edges a JOIN edges b USING (census_block_group, part_no, ring_no)
WHERE a.edge_no < b.edge_no
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
GROUP BY ALL
