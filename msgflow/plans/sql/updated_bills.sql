-- Tracked bills after the last change of each; DATA is an object or a JSON string holding one.
WITH envelopes AS (
    SELECT "timestamp", topic, "partition", "offset", CAST(decode(value) AS JSON) AS j
    FROM change_msgs
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
changes AS (
    SELECT * EXCLUDE (j), json_extract_string(j, '$.SUBSCRIBE_TYPE') AS kind,
           CASE
               WHEN json_type(j, '$.DATA') = 'OBJECT' THEN json_extract(j, '$.DATA')
               WHEN json_type(j, '$.DATA') = 'VARCHAR'
                    AND json_valid(json_extract_string(j, '$.DATA'))
                    AND json_type(json_extract_string(j, '$.DATA')) = 'OBJECT'
               THEN CAST(json_extract_string(j, '$.DATA') AS JSON)
           END AS d
    FROM envelopes
    WHERE json_extract_string(j, '$.TABLE_NAME') = 'TRACK_BIZ_STATUS_BILL'
      AND json_extract_string(j, '$.SUBSCRIBE_TYPE') IN ('INSERT', 'UPDATE', 'DELETE')
),
latest AS (
    SELECT *, json_extract_string(d, '$.BL_NO') AS bill
    FROM changes
    WHERE json_extract_string(d, '$.BL_NO') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY json_extract_string(d, '$.BL_NO')
        ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC
    ) = 1
)
SELECT "VSL_IMO_NO", "VSL_NAME", "BL_NO"
FROM bl_status b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.bill = b."BL_NO")
UNION ALL
SELECT json_extract_string(d, '$.VSL_IMO_NO'), json_extract_string(d, '$.VSL_NAME'), bill
FROM latest
WHERE kind <> 'DELETE'
