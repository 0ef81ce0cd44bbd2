WITH outer_fields AS (
    SELECT line_id, loaded_at, member.key AS path, member.value
    FROM {{feed_documents}}, json_each(doc) member
), fields AS (
    SELECT * FROM outer_fields
    UNION ALL
    SELECT line_id, loaded_at, o.path || '.' || member.key, member.value
    FROM outer_fields o, json_each(o.value) member
    WHERE json_type(o.value) = 'OBJECT'
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(DISTINCT line_id) AS line_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fields
WHERE json_type(value) != 'NULL'
GROUP BY ALL
