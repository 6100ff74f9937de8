-- Whole receipt documents unnested with SQL rules: every combination of
-- appendix, bill, cargo, package and unit; missing or empty arrays give no
-- rows, missing objects and null elements give NULL fields, no defaults.
WITH msgs AS (
{{receipt_records}}
),
appendices AS (
    SELECT rid, j, unnest(CASE WHEN json_type(j, '$.AppeneixInformation') = 'ARRAY'
                               THEN CAST(json_extract(j, '$.AppeneixInformation') AS JSON[]) END) AS a
    FROM msgs
),
bills AS (
    SELECT rid, unnest(CASE WHEN json_type(j, '$.BillOfLadingInformation') = 'ARRAY'
                            THEN CAST(json_extract(j, '$.BillOfLadingInformation') AS JSON[]) END) AS b
    FROM msgs
),
cargos AS (
    SELECT rid, unnest(CASE WHEN json_type(b, '$.DangerousCargoInformation') = 'ARRAY'
                            THEN CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[]) END) AS c
    FROM bills
),
combos AS (
    SELECT k.rid, k.c, p, u
    FROM cargos k,
         unnest(CASE WHEN json_type(k.c, '$.PackagesInformation') = 'ARRAY'
                     THEN CAST(json_extract(k.c, '$.PackagesInformation') AS JSON[]) END) AS t1(p),
         unnest(CASE WHEN json_type(k.c, '$.UnitInformation') = 'ARRAY'
                     THEN CAST(json_extract(k.c, '$.UnitInformation') AS JSON[]) END) AS t2(u)
)
SELECT
    json_extract_string(a.j, '$.VesselVoyageInformation.RecId1') AS RecId1,
    json_extract_string(a.j, '$.VesselVoyageInformation.VesselNo') AS VesselNo,
    json_extract_string(a.j, '$.HeadRecord.RecId2') AS RecId2,
    json_extract_string(a.j, '$.HeadRecord.MsgType') AS MsgType,
    json_extract_string(a.a, '$.RecId') AS RecId3,
    json_extract_string(a.a, '$.AppendixType') AS AppendixType,
    json_extract_string(x.c, '$.RecId') AS RecId5,
    json_extract_string(x.p, '$.RecId') AS RecId6,
    json_extract_string(x.u, '$.RecId') AS RecId7,
    json_extract_string(a.j, '$.TailRecord.RecId') AS RecId8,
    json_extract_string(a.j, '$.TailRecord.RecTtlQty') AS RecTtlQty
FROM appendices a
JOIN combos x ON x.rid = a.rid
