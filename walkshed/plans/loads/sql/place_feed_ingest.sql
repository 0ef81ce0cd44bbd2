WITH picked AS (
    SELECT line_id, doc,
           list_transform(
               json_extract(doc, ['$.op', '$.updated_at', '$.id', '$.names.primary',
                                  '$.names.common[0].primary', '$.categories.primary',
                                  '$.basic_category', '$.addresses[0].freeform', '$.phones[0]',
                                  '$.websites[0]', '$.operating_status']),
               lambda v: if(json_type(v) = 'VARCHAR', v ->> '$', NULL)) AS texts,
           list_transform(
               json_extract(doc, ['$.confidence', '$.geometry.lon', '$.geometry.lat']),
               lambda v: if(json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                            try_cast(v AS DOUBLE), NULL)) AS numbers,
           if(regexp_full_match(texts[2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
              try_strptime(texts[2], '%Y-%m-%dT%H:%M:%SZ'), NULL) AS moment,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN coalesce(texts[3], '') = '' THEN 'no_id'
                WHEN coalesce(texts[1], '') NOT IN ('upsert', 'delete') THEN 'bad_op'
                WHEN moment IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM {{feed_documents}}
), changes AS (
    SELECT line_id, texts[1] AS op, moment AS updated_at, texts[3] AS place_id,
           texts[4] AS place_name, texts[5] AS common_name, texts[6] AS primary_category,
           texts[7] AS basic_category, texts[8] AS address, texts[9] AS phone,
           texts[10] AS website, texts[11] AS operating_status,
           numbers[1] AS confidence_score, numbers[2] AS longitude, numbers[3] AS latitude
    FROM picked
    WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, status FROM picked) LEFT JOIN changes USING (line_id)
