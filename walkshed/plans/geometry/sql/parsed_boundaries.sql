-- Each distinct boundary with its coordinates as a list of parts.
WITH documents AS (
    SELECT *, (CASE WHEN json_valid(geometry) THEN geometry END)::JSON AS doc
    FROM (SELECT DISTINCT * FROM area_boundaries)
)
SELECT census_block_group, geometry, doc ->> 'type' AS geometry_type,
       CASE doc ->> 'type'
           WHEN 'Polygon' THEN [try_cast(doc -> 'coordinates' AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN try_cast(doc -> 'coordinates' AS DOUBLE[][][][])
       END AS parts
FROM documents
