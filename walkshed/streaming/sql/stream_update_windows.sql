SELECT census_block_group[:2] AS state_code, date_trunc('week', updated_at)::DATE AS week_start,
       count(*) AS updates, count(*) - count(median_household_income) AS missing_income,
       max(loaded_at) AS last_loaded_at
FROM {{usable_revisions}}
WHERE loaded_at <= updated_at + INTERVAL 7 DAYS
GROUP BY ALL
