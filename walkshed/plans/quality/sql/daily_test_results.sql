WITH day_rows AS (
    SELECT *, loaded_at::DATE AS load_date,
           count(*) OVER (PARTITION BY loaded_at::DATE, update_id) AS copies
    FROM demographic_updates
), runs AS (
    SELECT load_date,
           unnest(['update_id', 'census_block_group', 'updated_at', 'b01001e1']) AS column_name,
           unnest([count(DISTINCT update_id) FILTER (copies > 1),
                   count(*) - count(census_block_group), count(*) - count(updated_at),
                   count(*) - count(b01001e1)]) AS failures
    FROM day_rows
    GROUP BY load_date
)
SELECT load_date, column_name, if(column_name = 'update_id', 'unique', 'not_null') AS check_name,
       failures, failures = 0 AS passed,
       (SELECT avg((failures = 0)::INT) FROM runs
        WHERE column_name = r.column_name AND r.load_date - load_date BETWEEN 0 AND 6)
           AS pass_rate_7_days
FROM runs r
