-- One row per body event of each tracking message that has a header object
-- and a body array of objects; the sub-event is read from event_track and
-- every absent value becomes the text 'null'.
WITH msgs AS (
    SELECT row_number() OVER () AS rid, CAST(decode(value) AS JSON) AS j
    FROM tracking_msgs
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
usable AS (
    SELECT * FROM msgs
    WHERE json_type(j, '$.header') = 'OBJECT' AND json_type(j, '$.body') = 'ARRAY'
),
events AS (
    SELECT rid, j, unnest(CAST(json_extract(j, '$.body') AS JSON[])) AS e FROM usable
),
bad AS (
    SELECT rid FROM events WHERE e IS NULL OR json_type(e) <> 'OBJECT'
)
SELECT
    coalesce(json_extract_string(j, '$.header.traceId'), 'null') AS traceId,
    coalesce(json_extract_string(j, '$.header.appName'), 'null') AS appName,
    coalesce(json_extract_string(j, '$.header.deviceType'), 'null') AS deviceType,
    coalesce(json_extract_string(j, '$.header.version'), 'null') AS version,
    coalesce(json_extract_string(j, '$.header.ip'), 'null') AS ip,
    coalesce(json_extract_string(j, '$.header.sysTime'), 'null') AS sysTime,
    coalesce(json_extract_string(j, '$.header.userAgent'), 'null') AS userAgent,
    coalesce(json_extract_string(e, '$.txnType'), 'null') AS txnType,
    coalesce(json_extract_string(e, '$.txnCode'), 'null') AS txnCode,
    coalesce(json_extract_string(e, '$.txnSubCode'), 'null') AS txnSubCode,
    coalesce(json_extract_string(e, '$.refCode'), 'null') AS refCode,
    coalesce(json_extract_string(e, '$.txnValue'), 'null') AS txnValue,
    coalesce(json_extract_string(e, '$.event'), 'null') AS event,
    coalesce(json_extract_string(e, '$.event_track'), 'null') AS subEvent,
    coalesce(json_extract_string(e, '$.userId'), 'null') AS userId,
    coalesce(json_extract_string(e, '$.extend'), 'null') AS extend
FROM events
WHERE rid NOT IN (SELECT rid FROM bad)
