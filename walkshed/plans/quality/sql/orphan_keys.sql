WITH ids AS (
    SELECT 'area_boundaries' AS source, census_block_group FROM area_boundaries
    UNION ALL SELECT 'census_age', census_block_group FROM census_age
    UNION ALL SELECT 'census_income', census_block_group FROM census_income
    UNION ALL SELECT 'census_employment', census_block_group FROM census_employment
    UNION ALL SELECT 'demographic_updates', census_block_group FROM demographic_updates
), relationships (child_table, parent_table) AS (
    VALUES ('census_age', 'area_boundaries'), ('area_boundaries', 'census_age'),
           ('census_income', 'census_age'), ('census_employment', 'census_age'),
           ('demographic_updates', 'area_boundaries')
)
SELECT child_table, parent_table, census_block_group, count(*) AS child_rows
FROM relationships JOIN ids child ON source = child_table
WHERE census_block_group IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ids WHERE source = parent_table AND census_block_group = child.census_block_group)
GROUP BY ALL
