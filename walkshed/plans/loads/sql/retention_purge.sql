SELECT date_trunc('month', loaded_at)::DATE AS load_month,
       count(*) FILTER (loaded_at + INTERVAL 365 DAYS < TIMESTAMP '2025-04-15 05:00:00')
           AS rows_purged,
       count(*) - rows_purged AS rows_kept
FROM demographic_updates
GROUP BY load_month
