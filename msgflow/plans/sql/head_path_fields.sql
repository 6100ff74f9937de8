-- Fields picked by JSON path; NULL for missing paths, JSON null, payloads
-- that are not JSON objects and parseData held as a string.
WITH recs AS (
    SELECT "partition", "offset", decode(value) AS v FROM declaration_msgs
),
objects AS (
    SELECT "partition", "offset",
           CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j
    FROM recs
)
SELECT "partition", "offset",
       json_extract_string(j, '$.msgId') AS msgId,
       json_extract_string(j, '$.bizId') AS bizId,
       json_extract_string(j, '$.parseData[0].HeadRecord.FileCreateTime') AS FileCreateTime,
       json_extract_string(j, '$.parseData[0].VesselAndVoyageInformation.VslName') AS VslName,
       json_extract_string(j, '$.parseData[0].VesselAndVoyageInformation.VslImoNo') AS VslImoNo,
       json_extract_string(j, '$.parseData[0].BillOfLadingInformation[0].VslVoyageBlNo') AS billNo
FROM objects
