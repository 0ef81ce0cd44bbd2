SELECT model, column_name, check_name,
       if(check_name = 'not_null', count(record_id), count(DISTINCT value)) AS failures,
       failures = 0 AS passed
FROM {{declared_checks}} LEFT JOIN {{offending_values}} USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
