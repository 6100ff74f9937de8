-- Declaration records set aside, counted per day, topic and kind of defect.
WITH recs AS (
    SELECT row_number() OVER () AS rid, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, topic, decode(value) AS v
    FROM (SELECT * FROM declaration_msgs UNION ALL SELECT * FROM trial_declaration_msgs)
),
objects AS (
    SELECT rid, CAST(v AS JSON) AS j FROM recs WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
routed AS (
    SELECT rid,
           CASE WHEN json_type(j, '$.parseData') = 'ARRAY' THEN json_extract(j, '$.parseData')
                WHEN json_type(j, '$.parseData') = 'VARCHAR' AND json_valid(json_extract_string(j, '$.parseData'))
                     AND json_type(json_extract_string(j, '$.parseData')) = 'ARRAY'
                THEN CAST(json_extract_string(j, '$.parseData') AS JSON) END AS list
    FROM objects
    WHERE json_type(j, '$.bizId') = 'VARCHAR' AND json_extract_string(j, '$.bizId') = 'EDSCLR3'
      AND json_type(j, '$.msgType') = 'VARCHAR' AND json_extract_string(j, '$.msgType') = 'message_data'
),
elements AS (SELECT rid, unnest(CAST(list AS JSON[])) AS x FROM routed),
bill_lists AS (SELECT rid, CASE WHEN json_type(x, '$.BillOfLadingInformation') = 'ARRAY' THEN json_extract(x, '$.BillOfLadingInformation') END AS list FROM elements WHERE json_type(x) <> 'NULL'),
bills AS (SELECT rid, unnest(CAST(list AS JSON[])) AS x FROM bill_lists),
cargo_lists AS (SELECT rid, CASE WHEN json_type(x, '$.DangerousCargoInformation') = 'ARRAY' THEN json_extract(x, '$.DangerousCargoInformation') END AS list FROM bills WHERE json_type(x) <> 'NULL'),
cargoes AS (SELECT rid, unnest(CAST(list AS JSON[])) AS x FROM cargo_lists),
unit_lists AS (SELECT rid, CASE WHEN json_type(x, '$.UnitInformation') = 'ARRAY' THEN json_extract(x, '$.UnitInformation') END AS list FROM cargoes WHERE json_type(x) <> 'NULL'),
units AS (SELECT rid, unnest(CAST(list AS JSON[])) AS x FROM unit_lists),
reasons AS (
    SELECT rid, 'malformed' AS reason FROM recs WHERE rid NOT IN (SELECT rid FROM objects)
    UNION
    SELECT rid, 'missing array' FROM (FROM routed UNION ALL FROM bill_lists UNION ALL FROM cargo_lists UNION ALL FROM unit_lists) WHERE list IS NULL
    UNION
    SELECT rid, 'missing section' FROM elements
    WHERE json_type(x) <> 'NULL' AND (coalesce(json_type(x, '$.HeadRecord'), '') <> 'OBJECT' OR coalesce(json_type(x, '$.VesselAndVoyageInformation'), '') <> 'OBJECT')
    UNION
    SELECT rid, 'null element' FROM (FROM elements UNION ALL FROM bills UNION ALL FROM cargoes UNION ALL FROM units) WHERE x IS NULL OR json_type(x) = 'NULL'
)
SELECT day, topic, reason, count(*) AS records
FROM reasons JOIN recs USING (rid)
GROUP BY day, topic, reason
