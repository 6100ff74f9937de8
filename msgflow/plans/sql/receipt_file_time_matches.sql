-- Fully flattened receipt rows left-joined to receipt records whose file
-- creation time equals the unit record id.
WITH flat AS (
{{receipt_rows}}
)
SELECT f.RecId8, f.MsgType, f.RecId1
FROM flat f
LEFT JOIN danack_receipts r ON f.RecId8 = r.FILE_CREATE_TIME
