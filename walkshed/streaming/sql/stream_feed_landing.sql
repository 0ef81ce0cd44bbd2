SELECT file_name, count(*) FILTER (op = 'upsert') AS upserts,
       count(*) FILTER (op = 'delete') AS deletes, count(*) FILTER (status != 'ok') AS quarantined,
       max(updated_at) AS newest_change
FROM {{place_feed_ingest}}
JOIN (SELECT DISTINCT line_id, file_name FROM place_feed) USING (line_id)
GROUP BY file_name
