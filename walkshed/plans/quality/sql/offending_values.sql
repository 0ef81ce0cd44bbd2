-- The checked values that fail their check.
SELECT * FROM {{checked_values}}
QUALIFY CASE check_name
    WHEN 'not_null' THEN value IS NULL
    WHEN 'accepted_values' THEN NOT list_contains(accepted, value)
    ELSE count(value) OVER (PARTITION BY model, column_name, check_name, value) > 1 END
