-- Tracking records that are not JSON objects, lack a header object or a
-- body array, or hold a non-object body element.
WITH recs AS (
    SELECT row_number() OVER () AS rid, topic, "partition", "offset", "timestamp", decode(value) AS v
    FROM tracking_msgs
),
msgs AS (
    SELECT rid, CAST(v AS JSON) AS j FROM recs
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
events AS (
    SELECT rid, unnest(CASE WHEN json_type(j, '$.body') = 'ARRAY' THEN CAST(json_extract(j, '$.body') AS JSON[]) END) AS e
    FROM msgs
),
bad AS (
    SELECT rid FROM recs WHERE rid NOT IN (SELECT rid FROM msgs)
    UNION
    SELECT rid FROM msgs
    WHERE coalesce(json_type(j, '$.header'), '') <> 'OBJECT' OR coalesce(json_type(j, '$.body'), '') <> 'ARRAY'
    UNION
    SELECT rid FROM events WHERE e IS NULL OR json_type(e) <> 'OBJECT'
)
SELECT topic, "partition", "offset", "timestamp", v AS value
FROM recs
WHERE rid IN (SELECT rid FROM bad)
