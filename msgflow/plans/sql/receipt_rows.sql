-- Every bill, cargo, package and unit combination of each receipt times
-- every appendix, with head and tail; a receipt lacking a section or an
-- array, or with a non-object element anywhere, gives no rows. Absent values
-- become the text 'null'.
WITH msgs AS (
{{receipt_records}}
),
usable AS (
    SELECT * FROM msgs
    WHERE json_type(j, '$.VesselVoyageInformation') = 'OBJECT'
      AND json_type(j, '$.HeadRecord') = 'OBJECT'
      AND json_type(j, '$.TailRecord') = 'OBJECT'
      AND json_type(j, '$.BillOfLadingInformation') = 'ARRAY'
      AND json_type(j, '$.AppeneixInformation') = 'ARRAY'
),
appendices AS (
    SELECT rid, unnest(CAST(json_extract(j, '$.AppeneixInformation') AS JSON[])) AS a FROM usable
),
bills AS (
    SELECT rid, j, unnest(CAST(json_extract(j, '$.BillOfLadingInformation') AS JSON[])) AS b FROM usable
),
cargos AS (
    SELECT rid, j, b,
           unnest(CASE WHEN json_type(b, '$.DangerousCargoInformation') = 'ARRAY'
                       THEN CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[]) END) AS c
    FROM bills
),
packages AS (
    SELECT rid, unnest(CASE WHEN json_type(c, '$.PackagesInformation') = 'ARRAY'
                            THEN CAST(json_extract(c, '$.PackagesInformation') AS JSON[]) END) AS x
    FROM cargos
),
units AS (
    SELECT rid, unnest(CASE WHEN json_type(c, '$.UnitInformation') = 'ARRAY'
                            THEN CAST(json_extract(c, '$.UnitInformation') AS JSON[]) END) AS x
    FROM cargos
),
bad AS (
    SELECT rid FROM appendices WHERE a IS NULL OR json_type(a) <> 'OBJECT'
    UNION
    SELECT rid FROM bills
    WHERE b IS NULL OR json_type(b) <> 'OBJECT' OR coalesce(json_type(b, '$.DangerousCargoInformation'), '') <> 'ARRAY'
    UNION
    SELECT rid FROM cargos
    WHERE c IS NULL OR json_type(c) <> 'OBJECT'
       OR coalesce(json_type(c, '$.PackagesInformation'), '') <> 'ARRAY'
       OR coalesce(json_type(c, '$.UnitInformation'), '') <> 'ARRAY'
    UNION
    SELECT rid FROM packages WHERE x IS NULL OR json_type(x) <> 'OBJECT'
    UNION
    SELECT rid FROM units WHERE x IS NULL OR json_type(x) <> 'OBJECT'
),
combos AS (
    SELECT k.rid, k.j, k.b, k.c, p, u
    FROM cargos k,
         unnest(CAST(json_extract(k.c, '$.PackagesInformation') AS JSON[])) AS t1(p),
         unnest(CAST(json_extract(k.c, '$.UnitInformation') AS JSON[])) AS t2(u)
    WHERE k.rid NOT IN (SELECT rid FROM bad)
)
SELECT
    coalesce(json_extract_string(x.j, '$.HeadRecord.RecId2'), 'null') AS RecId2,
    coalesce(json_extract_string(x.j, '$.HeadRecord.MsgType'), 'null') AS MsgType,
    coalesce(json_extract_string(x.j, '$.VesselVoyageInformation.RecId1'), 'null') AS RecId1,
    coalesce(json_extract_string(x.j, '$.VesselVoyageInformation.VesselNo'), 'null') AS VesselNo,
    coalesce(json_extract_string(x.j, '$.TailRecord.RecId'), 'null') AS RecId4,
    coalesce(json_extract_string(x.j, '$.TailRecord.RecTtlQty'), 'null') AS RecTtlQty,
    coalesce(json_extract_string(x.b, '$.RecId3'), 'null') AS RecId3,
    coalesce(json_extract_string(x.b, '$.BlNo'), 'null') AS BlNo,
    coalesce(json_extract_string(x.c, '$.RecId'), 'null') AS RecId,
    coalesce(json_extract_string(x.c, '$.DgrgdAuditRcpNo'), 'null') AS DgrgdAuditRcpNo,
    coalesce(json_extract_string(x.p, '$.RecId'), 'null') AS RecId7,
    coalesce(json_extract_string(x.p, '$.PackagesNo'), 'null') AS PackagesNo,
    coalesce(json_extract_string(x.u, '$.RecId'), 'null') AS RecId8,
    coalesce(json_extract_string(x.u, '$.TypeOfUnit'), 'null') AS TypeOfUnit,
    coalesce(json_extract_string(a.a, '$.RecId'), 'null') AS RecId5,
    coalesce(json_extract_string(a.a, '$.AppendixType'), 'null') AS AppendixType
FROM combos x
JOIN appendices a ON a.rid = x.rid
