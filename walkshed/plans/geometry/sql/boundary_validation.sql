SELECT census_block_group, b.status, v.geometry_type, len(v.parts) AS parts,
       len(flatten(v.parts)) - len(v.parts) AS holes, len(v.positions) AS vertices
FROM {{measured_boundaries}} b LEFT JOIN {{valid_boundaries}} v USING (census_block_group)
