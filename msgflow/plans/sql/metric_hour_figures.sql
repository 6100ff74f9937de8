-- Hourly statistics of every metric over the readings with a real time and a
-- finite decimal number.
WITH rows AS (
{{metric_rows}}
),
readings AS (
    SELECT namespace, id, valueType, date_trunc('hour', try_strptime(time, '%Y-%m-%d %H:%M:%S')) AT TIME ZONE 'UTC' AS hour,
           TRY_CAST(trim(value, ' ') AS DOUBLE) AS number
    FROM rows
    WHERE regexp_full_match(time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT hour, namespace, id, valueType, count(*) AS readings, min(number), max(number), avg(number)
FROM readings
WHERE hour IS NOT NULL AND isfinite(number)
GROUP BY ALL
