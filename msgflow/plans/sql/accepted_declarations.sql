-- Routed declarations (bizId 'EDSCLR3', msgType 'message_data', both JSON
-- strings) that can be flattened, with their parseData array. A message is
-- left out when parseData is not an array (directly or as a JSON string),
-- an element lacks its head or vessel object or bill array, a bill lacks its
-- cargo array, a cargo lacks its unit array, or any array holds a
-- non-object.
WITH recs AS (
    SELECT row_number() OVER () AS rid, decode(value) AS v FROM declaration_msgs
),
msgs AS (
    SELECT rid, CAST(v AS JSON) AS j
    FROM recs
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
routed AS (
    SELECT rid, j,
           CASE
               WHEN json_type(j, '$.parseData') = 'ARRAY' THEN json_extract(j, '$.parseData')
               WHEN json_type(j, '$.parseData') = 'VARCHAR'
                    AND json_valid(json_extract_string(j, '$.parseData'))
                    AND json_type(json_extract_string(j, '$.parseData')) = 'ARRAY'
               THEN CAST(json_extract_string(j, '$.parseData') AS JSON)
           END AS pd
    FROM msgs
    WHERE json_type(j, '$.bizId') = 'VARCHAR' AND json_extract_string(j, '$.bizId') = 'EDSCLR3'
      AND json_type(j, '$.msgType') = 'VARCHAR' AND json_extract_string(j, '$.msgType') = 'message_data'
),
elements AS (
    SELECT rid, j, unnest(CAST(pd AS JSON[])) AS p FROM routed
),
bills AS (
    SELECT rid, j, p,
           unnest(CASE WHEN json_type(p, '$.BillOfLadingInformation') = 'ARRAY'
                       THEN CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[]) END) AS b
    FROM elements
),
cargos AS (
    SELECT rid, j, p, b,
           unnest(CASE WHEN json_type(b, '$.DangerousCargoInformation') = 'ARRAY'
                       THEN CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[]) END) AS c
    FROM bills
),
units AS (
    SELECT rid, j, p, b, c,
           unnest(CASE WHEN json_type(c, '$.UnitInformation') = 'ARRAY'
                       THEN CAST(json_extract(c, '$.UnitInformation') AS JSON[]) END) AS u
    FROM cargos
),
bad AS (
    SELECT rid FROM routed WHERE pd IS NULL
    UNION
    SELECT rid FROM elements
    WHERE p IS NULL OR json_type(p) <> 'OBJECT'
       OR coalesce(json_type(p, '$.HeadRecord'), '') <> 'OBJECT'
       OR coalesce(json_type(p, '$.VesselAndVoyageInformation'), '') <> 'OBJECT'
       OR coalesce(json_type(p, '$.BillOfLadingInformation'), '') <> 'ARRAY'
    UNION
    SELECT rid FROM bills
    WHERE b IS NULL OR json_type(b) <> 'OBJECT'
       OR coalesce(json_type(b, '$.DangerousCargoInformation'), '') <> 'ARRAY'
    UNION
    SELECT rid FROM cargos
    WHERE c IS NULL OR json_type(c) <> 'OBJECT'
       OR coalesce(json_type(c, '$.UnitInformation'), '') <> 'ARRAY'
    UNION
    SELECT rid FROM units WHERE u IS NULL OR json_type(u) <> 'OBJECT'
)
SELECT rid, j, pd
FROM routed
WHERE rid NOT IN (SELECT rid FROM bad)
