WITH versions AS (
    SELECT DISTINCT *, 'upsert' AS op FROM {{flat_places}}
    UNION ALL BY NAME
    SELECT * FROM {{classified_changes}}
)
SELECT place_id, updated_at, place_name, common_name, primary_category, basic_category, address,
       phone, website, operating_status, confidence_score, longitude, latitude
FROM versions
QUALIFY op = 'upsert'
    AND rank() OVER (PARTITION BY place_id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
