-- Every row of places, repeats included, flattened and classified.
WITH place_rows AS (
    SELECT id AS place_id, names.primary AS place_name, names.common[1].primary AS common_name,
           categories.primary AS primary_category, basic_category,
           addresses[1].freeform AS address, phones[1] AS phone, websites[1] AS website,
           operating_status, confidence AS confidence_score,
           geometry.lon AS longitude, geometry.lat AS latitude
    FROM places
)
SELECT * FROM {{place_rules}}
