SELECT model, column_name, check_name, record_id, count(*) AS row_count
FROM {{offending_values}}
GROUP BY ALL
