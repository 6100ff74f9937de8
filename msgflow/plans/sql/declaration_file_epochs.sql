-- File creation time of every parseData element of the accepted routed
-- declarations, as epoch seconds, date and midnight (UTC); text that is not
-- exactly twelve digits of a valid yyyyMMddHHmm time gives NULL.
WITH accepted AS (
{{accepted_declarations}}
),
elements AS (
    SELECT j, unnest(CAST(pd AS JSON[])) AS p FROM accepted
),
times AS (
    SELECT json_extract_string(j, '$.msgId') AS msgId,
           json_extract_string(p, '$.HeadRecord.FileCreateTime') AS FileCreateTime
    FROM elements
),
parsed AS (
    SELECT msgId, FileCreateTime,
           CASE WHEN regexp_full_match(FileCreateTime, '[0-9]{12}')
                THEN try_strptime(FileCreateTime, '%Y%m%d%H%M') END AS t
    FROM times
)
SELECT msgId, FileCreateTime,
       CAST(epoch(t) AS BIGINT) AS epoch_seconds,
       CAST(t AS DATE) AS file_date,
       CAST(CAST(t AS DATE) AS TIMESTAMP) AS day_start
FROM parsed
