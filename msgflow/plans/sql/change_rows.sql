-- Table-change envelopes with the vessel fields of the changed row; DATA is
-- an object or a JSON string holding one.
WITH envelopes AS (
    SELECT topic, CAST(decode(value) AS JSON) AS j
    FROM change_msgs
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
rows AS (
    SELECT topic, j,
           CASE
               WHEN json_type(j, '$.DATA') = 'OBJECT' THEN json_extract(j, '$.DATA')
               WHEN json_type(j, '$.DATA') = 'VARCHAR'
                    AND json_valid(json_extract_string(j, '$.DATA'))
                    AND json_type(json_extract_string(j, '$.DATA')) = 'OBJECT'
               THEN CAST(json_extract_string(j, '$.DATA') AS JSON)
           END AS d
    FROM envelopes
)
SELECT topic,
       json_extract_string(j, '$.APP_NAME') AS APP_NAME,
       json_extract_string(j, '$.TABLE_NAME') AS TABLE_NAME,
       json_extract_string(j, '$.SUBSCRIBE_TYPE') AS SUBSCRIBE_TYPE,
       json_extract_string(d, '$.VSL_IMO_NO') AS VSL_IMO_NO,
       json_extract_string(d, '$.VSL_NAME') AS VSL_NAME
FROM rows
