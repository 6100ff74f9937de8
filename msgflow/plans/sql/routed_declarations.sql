-- Records whose payload is a JSON object with bizId 'EDSCLR3' and msgType
-- 'message_data' as JSON strings.
WITH decoded AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM declaration_msgs
)
SELECT topic, "partition", "offset", "timestamp", v AS value
FROM decoded
WHERE v IS NOT NULL
  AND json_valid(v)
  AND json_type(v) = 'OBJECT'
  AND json_type(v, '$.bizId') = 'VARCHAR' AND json_extract_string(v, '$.bizId') = 'EDSCLR3'
  AND json_type(v, '$.msgType') = 'VARCHAR' AND json_extract_string(v, '$.msgType') = 'message_data'
