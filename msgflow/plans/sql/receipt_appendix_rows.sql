-- One row per appendix of each receipt with vessel, head and tail objects
-- and an appendix array of objects; absent values become the text 'null'.
WITH msgs AS (
{{receipt_records}}
),
usable AS (
    SELECT * FROM msgs
    WHERE json_type(j, '$.VesselVoyageInformation') = 'OBJECT'
      AND json_type(j, '$.HeadRecord') = 'OBJECT'
      AND json_type(j, '$.TailRecord') = 'OBJECT'
      AND json_type(j, '$.AppeneixInformation') = 'ARRAY'
),
appendices AS (
    SELECT rid, j, unnest(CAST(json_extract(j, '$.AppeneixInformation') AS JSON[])) AS a FROM usable
),
bad AS (
    SELECT rid FROM appendices WHERE a IS NULL OR json_type(a) <> 'OBJECT'
)
SELECT
    coalesce(json_extract_string(j, '$.VesselVoyageInformation.RecId1'), 'null') AS RecId1,
    coalesce(json_extract_string(j, '$.VesselVoyageInformation.VesselNo'), 'null') AS VesselNo,
    coalesce(json_extract_string(j, '$.HeadRecord.RecId2'), 'null') AS RecId2,
    coalesce(json_extract_string(j, '$.HeadRecord.MsgType'), 'null') AS MsgType,
    coalesce(json_extract_string(j, '$.TailRecord.RecId'), 'null') AS RecId3,
    coalesce(json_extract_string(j, '$.TailRecord.RecTtlQty'), 'null') AS RecTtlQty,
    coalesce(json_extract_string(a, '$.RecId'), 'null') AS RecId,
    coalesce(json_extract_string(a, '$.AppendixType'), 'null') AS AppendixType
FROM appendices
WHERE rid NOT IN (SELECT rid FROM bad)
