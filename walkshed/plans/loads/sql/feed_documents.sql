-- Each distinct line with its payload as JSON, null unless that is an object.
SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]')
               THEN payload END::JSON AS doc
FROM (SELECT DISTINCT * FROM place_feed)
