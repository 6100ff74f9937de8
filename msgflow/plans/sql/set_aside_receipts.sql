-- Receipt records that are not JSON objects, lack a section object or an
-- array, or hold a non-object element in any array.
WITH recs AS (
    SELECT row_number() OVER () AS rid, topic, "partition", "offset", "timestamp", decode(value) AS v
    FROM receipt_msgs
),
msgs AS (
    SELECT rid, CAST(v AS JSON) AS j FROM recs
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
appendices AS (
    SELECT rid, unnest(CASE WHEN json_type(j, '$.AppeneixInformation') = 'ARRAY'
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
    SELECT rid FROM recs WHERE rid NOT IN (SELECT rid FROM msgs)
    UNION
    SELECT rid FROM msgs
    WHERE coalesce(json_type(j, '$.VesselVoyageInformation'), '') <> 'OBJECT'
       OR coalesce(json_type(j, '$.HeadRecord'), '') <> 'OBJECT'
       OR coalesce(json_type(j, '$.TailRecord'), '') <> 'OBJECT'
       OR coalesce(json_type(j, '$.BillOfLadingInformation'), '') <> 'ARRAY'
       OR coalesce(json_type(j, '$.AppeneixInformation'), '') <> 'ARRAY'
    UNION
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
)
SELECT topic, "partition", "offset", "timestamp", v AS value
FROM recs
WHERE rid IN (SELECT rid FROM bad)
