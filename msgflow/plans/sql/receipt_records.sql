-- Receipt records whose payload is a valid JSON object, numbered.
SELECT row_number() OVER () AS rid, CAST(decode(value) AS JSON) AS j
FROM receipt_msgs
WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
