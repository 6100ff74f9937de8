-- The resolved units with res_3: 'Y' per newest decided receipt (status
-- present and not '1', NULL times oldest, ties kept) of the unit's
-- ORG_MSG_NO that is an approval ('2').
WITH resolved AS (
{{resolved_units}}
),
latest AS (
    SELECT ORG_MSG_NO, RCP_DESC
    FROM (
        SELECT ORG_MSG_NO, RCP_DESC,
               rank() OVER (PARTITION BY ORG_MSG_NO ORDER BY CREATE_TIME DESC NULLS LAST) AS r
        FROM danack_receipts
        WHERE RCP_DESC IS NOT NULL AND RCP_DESC <> '1'
    )
    WHERE r = 1
)
SELECT u.*, CASE WHEN l.RCP_DESC = '2' THEN 'Y' ELSE 'N' END AS res_3
FROM resolved u
LEFT JOIN latest l ON u.ORG_MSG_NO = l.ORG_MSG_NO
