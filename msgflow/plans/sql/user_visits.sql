-- Sessions of each user: events with less than 30 minutes between each and the
-- next. Messages with equal text count once.
WITH msgs AS (
    SELECT row_number() OVER () AS rid, CAST(v AS JSON) AS j
    FROM (SELECT DISTINCT decode(value) AS v FROM tracking_msgs WHERE value IS NOT NULL)
    WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
usable AS (
    SELECT * FROM msgs WHERE json_type(j, '$.header') = 'OBJECT' AND json_type(j, '$.body') = 'ARRAY'
),
events AS (
    SELECT rid, j, unnest(CAST(json_extract(j, '$.body') AS JSON[])) AS e FROM usable
),
timed AS (
    SELECT coalesce(json_extract_string(e, '$.userId'), 'null') AS userId,
           try_strptime(json_extract_string(j, '$.header.sysTime'), '%Y-%m-%d %H:%M:%S') AS taken
    FROM events
    WHERE rid NOT IN (SELECT rid FROM events WHERE e IS NULL OR json_type(e) <> 'OBJECT')
      AND regexp_full_match(json_extract_string(j, '$.header.sysTime'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
),
marked AS (
    SELECT userId, taken, coalesce(taken - lag(taken) OVER own >= INTERVAL 30 MINUTE, true) AS fresh
    FROM timed WHERE userId <> 'null' AND taken IS NOT NULL
    WINDOW own AS (PARTITION BY userId ORDER BY taken)
),
numbered AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY userId ORDER BY taken RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT userId, min(taken) AT TIME ZONE 'UTC' AS session_start, max(taken) AT TIME ZONE 'UTC' AS session_end, count(*) AS events
FROM numbered
GROUP BY userId, session
