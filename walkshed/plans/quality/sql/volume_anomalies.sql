WITH loads AS (
    SELECT feed, loaded_at::DATE AS load_date, loaded_at FROM {{feed_loads}}
    WHERE feed != 'manual_uploads'
), days AS (
    SELECT feed, min(load_date) AS first_date,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM loads
    GROUP BY feed
), counts AS (
    SELECT feed, load_date, first_date, count(loaded_at) AS row_count
    FROM days LEFT JOIN loads USING (feed, load_date)
    GROUP BY ALL
)
SELECT feed, load_date, row_count,
       if(load_date - first_date >= 7, avg(row_count) OVER week_before, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count > 2 * baseline THEN 'spike'
            WHEN row_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS status
FROM counts
WINDOW week_before AS (
    PARTITION BY feed ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
