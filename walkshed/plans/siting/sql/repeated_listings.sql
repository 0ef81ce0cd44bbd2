-- The places among the surrounding statement's listings that are listed more than once.
WITH members AS MATERIALIZED (
    SELECT DISTINCT place_id AS id, lower(trim(place_name, ' ')) AS name, confidence_score,
           longitude, latitude
    FROM listings
    WHERE is_located AND name != ''
), point_pairs AS (
    SELECT one.id AS a, other.id AS b, one.longitude, one.latitude,
           other.longitude AS lon2, other.latitude AS lat2
    FROM members one JOIN members other USING (name)
), links AS MATERIALIZED (
    SELECT a, b FROM {{measured_pairs}} WHERE meters <= 50
)
SELECT id AS place_id,
       first(id) OVER (PARTITION BY group_id ORDER BY confidence_score DESC NULLS LAST, id)
           AS survivor_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM members JOIN {{linked_groups}} USING (id)
QUALIFY group_size > 1
