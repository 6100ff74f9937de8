-- One row per bill, cargo, package and unit of each receipt (packages and
-- units of a cargo multiply). A receipt without a vessel object, with a
-- missing array or with a non-object element gives no rows.
WITH msgs AS (
{{receipt_records}}
),
usable AS (
    SELECT * FROM msgs
    WHERE json_type(j, '$.VesselVoyageInformation') = 'OBJECT'
      AND json_type(j, '$.BillOfLadingInformation') = 'ARRAY'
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
    SELECT rid, c,
           unnest(CASE WHEN json_type(c, '$.PackagesInformation') = 'ARRAY'
                       THEN CAST(json_extract(c, '$.PackagesInformation') AS JSON[]) END) AS x
    FROM cargos
),
units AS (
    SELECT rid, c,
           unnest(CASE WHEN json_type(c, '$.UnitInformation') = 'ARRAY'
                       THEN CAST(json_extract(c, '$.UnitInformation') AS JSON[]) END) AS x
    FROM cargos
),
cargo_ids AS (
    SELECT rid, j, b, c, row_number() OVER () AS cid FROM cargos
),
bad AS (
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
pairs AS (
    SELECT k.rid, k.j, k.b, k.c, p, u
    FROM cargo_ids k,
         unnest(CAST(json_extract(k.c, '$.PackagesInformation') AS JSON[])) AS t1(p),
         unnest(CAST(json_extract(k.c, '$.UnitInformation') AS JSON[])) AS t2(u)
    WHERE k.rid NOT IN (SELECT rid FROM bad)
)
SELECT
    coalesce(json_extract_string(j, '$.VesselVoyageInformation.RecId1'), 'null') AS RecId1,
    coalesce(json_extract_string(j, '$.VesselVoyageInformation.VesselNo'), 'null') AS VesselNo,
    json_extract_string(b, '$.RecId3') AS RecId3,
    json_extract_string(b, '$.BlNo') AS BlNo,
    json_extract_string(c, '$.RecId') AS RecId,
    json_extract_string(c, '$.DgrgdAuditRcpNo') AS DgrgdAuditRcpNo,
    coalesce(json_extract_string(p, '$.RecId'), 'null') AS RecId7,
    coalesce(json_extract_string(p, '$.PackagesNo'), 'null') AS PackagesNo,
    coalesce(json_extract_string(u, '$.RecId'), 'null') AS RecId8,
    coalesce(json_extract_string(u, '$.TypeOfUnit'), 'null') AS TypeOfUnit
FROM pairs
