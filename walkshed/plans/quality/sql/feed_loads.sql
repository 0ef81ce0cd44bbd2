-- When each row of each feed arrived.
SELECT 'demographic_updates' AS feed, loaded_at FROM demographic_updates
UNION ALL SELECT 'place_feed', loaded_at FROM place_feed
UNION ALL SELECT 'manual_uploads', loaded_at FROM manual_uploads
