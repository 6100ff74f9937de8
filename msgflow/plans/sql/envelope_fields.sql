-- The envelope's top-level keys as text (strings unquoted, other values as
-- JSON text); all NULL when the payload is not a JSON object.
WITH recs AS (
    SELECT "partition", "offset", decode(value) AS v FROM declaration_msgs
),
objects AS (
    SELECT "partition", "offset",
           CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j
    FROM recs
)
SELECT "partition", "offset",
       json_extract_string(j, '$.msgId') AS msgId,
       json_extract_string(j, '$.bizId') AS bizId,
       json_extract_string(j, '$.msgType') AS msgType,
       json_extract_string(j, '$.bizUniqueId') AS bizUniqueId,
       json_extract_string(j, '$.destination') AS destination,
       json_extract_string(j, '$.parseData') AS parseData
FROM objects
