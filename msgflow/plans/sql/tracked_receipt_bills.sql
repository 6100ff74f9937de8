-- Tracked bills of lading named by receipts, a row per pair of bill element and tracked bill.
WITH bills AS (
{{receipt_bill_elements}}
)
SELECT VSL_IMO_NO, VSL_NAME, BL_NO, RecId2, MsgType, received_at
FROM bills JOIN bl_status ON json_extract_string(bill, '$.BlNo') = BL_NO
