-- Receipts ranked per declaration number, newest first, ties sharing a rank,
-- NULL times last.
SELECT ORG_MSG_NO, AA_RCP_NO, RCP_DESC, CREATE_TIME, FILE_CREATE_TIME,
       CAST(rank() OVER (PARTITION BY ORG_MSG_NO ORDER BY CREATE_TIME DESC NULLS LAST) AS INTEGER) AS rk
FROM danack_receipts
