WITH cells AS (
    SELECT 'census_age' AS table_name, * FROM census_age
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (census_block_group))))
    UNION ALL
    SELECT 'census_income', * FROM census_income
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (census_block_group))))
    UNION ALL
    SELECT 'census_employment', * FROM census_employment
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (census_block_group))))
)
SELECT table_name, lower(name) AS column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY ALL
