-- Bill elements of every receipt that is a JSON object, with its time and head.
SELECT timestamp AS received_at, json_extract_string(j, '$.HeadRecord.RecId2') AS RecId2,
       json_extract_string(j, '$.HeadRecord.MsgType') AS MsgType, unnest(CAST(json_extract(j, '$.BillOfLadingInformation') AS JSON[])) AS bill
FROM (SELECT timestamp, CAST(decode(value) AS JSON) AS j FROM receipt_msgs WHERE value IS NOT NULL AND json_valid(decode(value)))
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.BillOfLadingInformation') = 'ARRAY'
