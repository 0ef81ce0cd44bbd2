-- The populated areas by the census tables.
WITH figures AS {{demographics_staging}}
SELECT * FROM {{demand_rules}}
