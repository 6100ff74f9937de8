-- One row per parseData element (an array, or a JSON string holding one) of
-- every declaration that is a JSON object, with its 0-based position and
-- the element as JSON text.
WITH msgs AS (
    SELECT "partition", "offset", CAST(v AS JSON) AS j
    FROM (SELECT "partition", "offset", decode(value) AS v FROM declaration_msgs)
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
arrays AS (
    SELECT "partition", "offset", json_extract_string(j, '$.msgId') AS msgId,
           CASE
               WHEN json_type(j, '$.parseData') = 'ARRAY' THEN json_extract(j, '$.parseData')
               WHEN json_type(j, '$.parseData') = 'VARCHAR'
                    AND json_valid(json_extract_string(j, '$.parseData'))
                    AND json_type(json_extract_string(j, '$.parseData')) = 'ARRAY'
               THEN CAST(json_extract_string(j, '$.parseData') AS JSON)
           END AS pd
    FROM msgs
)
SELECT "partition", "offset", msgId,
       CAST(generate_subscripts(CAST(pd AS JSON[]), 1) - 1 AS INTEGER) AS pos,
       CAST(unnest(CAST(pd AS JSON[])) AS VARCHAR) AS element
FROM arrays
WHERE pd IS NOT NULL
