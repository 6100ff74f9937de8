-- Tracked bills completed by the one IMO number that declarations and certificates give for them.
WITH accepted AS (
{{accepted_declarations}}
),
elements AS (SELECT unnest(CAST(pd AS JSON[])) AS p FROM accepted),
bills AS (SELECT p, unnest(CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[])) AS b FROM elements),
evidence AS (
    SELECT json_extract_string(b, '$.VslVoyageBlNo') AS bill, json_extract_string(p, '$.VesselAndVoyageInformation.VslImoNo') AS imo FROM bills
    UNION
    SELECT BL_NO, VSL_IMO_NO FROM packing_certs
),
numbers AS (SELECT bill, list(DISTINCT imo) AS imos FROM evidence WHERE imo NOT IN ('', 'N/A') GROUP BY bill)
SELECT
    CASE WHEN coalesce(VSL_IMO_NO, '') IN ('', 'N/A') AND len(imos) = 1 THEN imos[1] ELSE VSL_IMO_NO END AS VSL_IMO_NO,
    VSL_NAME,
    BL_NO,
    CASE
        WHEN coalesce(VSL_IMO_NO, '') NOT IN ('', 'N/A') THEN 'given'
        WHEN imos IS NULL THEN 'unknown'
        WHEN len(imos) = 1 THEN 'found'
        ELSE 'conflict'
    END AS outcome
FROM bl_status LEFT JOIN numbers ON BL_NO = bill
