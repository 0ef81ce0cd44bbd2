WITH feeds AS (
    SELECT unnest(['demographic_updates', 'place_feed', 'manual_uploads']) AS feed,
           TIMESTAMP '2025-04-01 08:00:00' AS as_of
)
SELECT feeds.feed, count(loaded_at) AS row_count, max(loaded_at) AS last_loaded_at,
       epoch(as_of - last_loaded_at) / 3600 AS hours_since_load,
       coalesce(hours_since_load > 24, true) AS is_stale
FROM feeds LEFT JOIN {{feed_loads}} loads ON loads.feed = feeds.feed AND loaded_at <= as_of
GROUP BY feeds.feed, as_of
