-- Per declaration number, the newest receipts among those with a decision
-- (status present and not '1'), ties included.
WITH decided AS (
    SELECT ORG_MSG_NO, RCP_DESC, AA_RCP_NO, CREATE_TIME,
           rank() OVER (PARTITION BY ORG_MSG_NO ORDER BY CREATE_TIME DESC NULLS LAST) AS r
    FROM danack_receipts
    WHERE RCP_DESC IS NOT NULL AND RCP_DESC <> '1'
)
SELECT ORG_MSG_NO, RCP_DESC, AA_RCP_NO, CREATE_TIME, CAST(1 AS INTEGER) AS rk
FROM decided
WHERE r = 1
