-- One row per listed part of each JSON-lines user action; a null part gives
-- NULL part fields.
WITH actions AS (
    SELECT CAST(value AS JSON) AS j
    FROM action_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
parts AS (
    SELECT j, unnest(CASE WHEN json_type(j, '$.actionInfo.partList') = 'ARRAY'
                          THEN CAST(json_extract(j, '$.actionInfo.partList') AS JSON[]) END) AS p
    FROM actions
)
SELECT json_extract_string(j, '$.username') AS username,
       json_extract_string(j, '$.actionInfo.id') AS id,
       json_extract_string(j, '$.actionInfo.age') AS age,
       json_extract_string(p, '$.uname') AS uname,
       json_extract_string(p, '$.code') AS code
FROM parts
