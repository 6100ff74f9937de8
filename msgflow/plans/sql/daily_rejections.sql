-- Set-aside records of the declaration, receipt and tracking topics counted
-- per topic, broker day (UTC) and reason.
WITH rejected AS (
    SELECT * FROM (
{{set_aside_declarations}}
    )
    UNION ALL
    SELECT * FROM (
{{set_aside_receipts}}
    )
    UNION ALL
    SELECT * FROM (
{{set_aside_tracking_events}}
    )
)
SELECT topic,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
            THEN 'unusable' ELSE 'malformed' END AS reason,
       count(*) AS records
FROM rejected
GROUP BY ALL
