-- Per unit record id, the sorted compact JSON texts {RecId1, MsgType} of
-- every matched row, duplicates kept.
WITH matched AS (
{{receipt_file_time_matches}}
)
SELECT RecId8,
       list_sort(list(CAST(json_object('RecId1', RecId1, 'MsgType', MsgType) AS VARCHAR))) AS "values"
FROM matched
GROUP BY RecId8
