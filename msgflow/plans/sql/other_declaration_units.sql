-- Units of declarations whose bizId is present and not 'EDSCLR3', unnested
-- with SQL rules: parseData as an array or a JSON string holding one;
-- missing or empty arrays and null elements above unit level give no rows;
-- a null unit gives NULL unit fields; no defaults.
WITH msgs AS (
    SELECT CAST(v AS JSON) AS j
    FROM (SELECT decode(value) AS v FROM declaration_msgs)
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
chosen AS (
    SELECT j,
           CASE
               WHEN json_type(j, '$.parseData') = 'ARRAY' THEN json_extract(j, '$.parseData')
               WHEN json_type(j, '$.parseData') = 'VARCHAR'
                    AND json_valid(json_extract_string(j, '$.parseData'))
                    AND json_type(json_extract_string(j, '$.parseData')) = 'ARRAY'
               THEN CAST(json_extract_string(j, '$.parseData') AS JSON)
           END AS pd
    FROM msgs
    WHERE json_extract_string(j, '$.bizId') IS NOT NULL AND json_extract_string(j, '$.bizId') <> 'EDSCLR3'
),
elements AS (SELECT j, unnest(CAST(pd AS JSON[])) AS p FROM chosen),
bills AS (
    SELECT j, p, unnest(CASE WHEN json_type(p, '$.BillOfLadingInformation') = 'ARRAY'
                             THEN CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[]) END) AS b
    FROM elements
),
cargos AS (
    SELECT j, p, unnest(CASE WHEN json_type(b, '$.DangerousCargoInformation') = 'ARRAY'
                             THEN CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[]) END) AS c
    FROM bills
),
units AS (
    SELECT j, p, c, unnest(CASE WHEN json_type(c, '$.UnitInformation') = 'ARRAY'
                                THEN CAST(json_extract(c, '$.UnitInformation') AS JSON[]) END) AS u
    FROM cargos
)
SELECT
    json_extract_string(j, '$.msgId') AS msgId,
    json_extract_string(j, '$.bizId') AS bizId,
    json_extract_string(j, '$.msgType') AS msgType,
    json_extract_string(j, '$.bizUniqueId') AS bizUniqueId,
    json_extract_string(j, '$.destination') AS destination,
    json_extract_string(p, '$.HeadRecord.FileFun') AS FileFun,
    json_extract_string(p, '$.HeadRecord.SenderCode') AS SenderCode,
    json_extract_string(p, '$.HeadRecord.RecipientCode') AS RecipientCode,
    json_extract_string(p, '$.HeadRecord.FileCreateTime') AS FileCreateTime,
    json_extract_string(p, '$.HeadRecord.MsgType') AS MessageType,
    json_extract_string(p, '$.HeadRecord.FileDesp') AS FileDesp,
    json_extract_string(p, '$.VesselAndVoyageInformation.VslName') AS VslName,
    json_extract_string(p, '$.VesselAndVoyageInformation.Voyage') AS Voyage,
    json_extract_string(c, '$.MsaDeclAudtNo') AS MsaDeclAudtNo,
    json_extract_string(u, '$.UnitIdNo') AS UnitIdNo,
    json_extract_string(u, '$.UnitType') AS UnitType,
    json_extract_string(u, '$.CertCtnrztnNo') AS CertCtnrztnNo,
    json_extract_string(u, '$.CtnrGrossWt') AS CtnrGrossWt,
    json_extract_string(u, '$.PkgQtyInCtnr') AS PkgQtyInCtnr
FROM units
