-- Metric messages that are JSON objects, as six text fields.
SELECT
    json_extract_string(v, '$.time') AS time,
    json_extract_string(v, '$.namespace') AS namespace,
    json_extract_string(v, '$.id') AS id,
    json_extract_string(v, '$.region') AS region,
    json_extract_string(v, '$.value') AS value,
    json_extract_string(v, '$.valueType') AS valueType
FROM (SELECT decode(value) AS v FROM metric_msgs)
WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
