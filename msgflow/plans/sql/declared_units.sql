-- Routed declarations flattened to one row per declared unit; only the
-- vessel name has a default, the text 'null'.
WITH accepted AS (
{{accepted_declarations}}
),
elements AS (
    SELECT j, unnest(CAST(pd AS JSON[])) AS p FROM accepted
),
bills AS (
    SELECT j, p, unnest(CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[])) AS b FROM elements
),
cargos AS (
    SELECT j, p, b, unnest(CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[])) AS c FROM bills
),
units AS (
    SELECT j, p, b, c, unnest(CAST(json_extract(c, '$.UnitInformation') AS JSON[])) AS u FROM cargos
)
SELECT
    json_extract_string(j, '$.msgId') AS msgId,
    json_extract_string(j, '$.bizId') AS bizId,
    json_extract_string(j, '$.msgType') AS msgType,
    json_extract_string(j, '$.bizUniqueId') AS bizUniqueId,
    json_extract_string(j, '$.destination') AS destination,
    json_extract_string(p, '$.HeadRecord.FileFun') AS FunctionCode,
    json_extract_string(p, '$.HeadRecord.SenderCode') AS SenderCode,
    json_extract_string(p, '$.HeadRecord.RecipientCode') AS ReceiverCode,
    json_extract_string(p, '$.HeadRecord.FileCreateTime') AS FileCreateTime,
    json_extract_string(p, '$.HeadRecord.MsgType') AS MessageType,
    json_extract_string(p, '$.HeadRecord.FileDesp') AS Description,
    coalesce(json_extract_string(p, '$.VesselAndVoyageInformation.VslName'), 'null') AS vslName,
    json_extract_string(p, '$.VesselAndVoyageInformation.Voyage') AS voyage,
    json_extract_string(p, '$.VesselAndVoyageInformation.VslImoNo') AS VslImoNo,
    json_extract_string(b, '$.VslVoyageBlNo') AS billNo,
    json_extract_string(c, '$.MsaDeclAudtNo') AS vesselDeclarationPreNo,
    json_extract_string(u, '$.UnitIdNo') AS ctnNo,
    json_extract_string(u, '$.UnitType') AS UnitType,
    json_extract_string(u, '$.CertCtnrztnNo') AS CertCtnrztnNo,
    json_extract_string(u, '$.CtnrGrossWt') AS CtnrGrossWt,
    json_extract_string(u, '$.PkgQtyInCtnr') AS PkgQtyInCtnr,
    json_extract_string(u, '$.CtnrSizeType') AS CtnrSizeType
FROM units
