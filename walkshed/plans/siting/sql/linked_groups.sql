-- Each id of the surrounding statement's members, with the least id that its links lead to.
WITH RECURSIVE reached (id, source) AS (
    SELECT id, id FROM members
    UNION
    SELECT b, source FROM reached JOIN links ON a = id WHERE source < b
)
SELECT id, min(source) AS group_id FROM reached GROUP BY id
