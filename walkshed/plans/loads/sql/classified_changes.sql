-- The usable changes, each classified by its own payload.
WITH place_rows AS (SELECT * FROM {{place_feed_ingest}} WHERE status = 'ok')
SELECT * FROM {{place_rules}}
