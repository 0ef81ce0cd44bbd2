SELECT census_block_group, vertex_no, p[2] AS latitude, p[1] AS longitude
FROM (
    SELECT census_block_group, unnest(parts[1][1]) AS p,
           generate_subscripts(parts[1][1], 1) AS vertex_no
    FROM {{valid_boundaries}}
)
