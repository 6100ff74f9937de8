-- Declared cargoes whose latest decisions by departure are not all approvals, or that have none.
WITH accepted AS (
{{accepted_declarations}}
),
elements AS (SELECT unnest(CAST(pd AS JSON[])) AS p FROM accepted),
bills AS (SELECT p, unnest(CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[])) AS b FROM elements),
goods AS (SELECT p, unnest(CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[])) AS c FROM bills),
cargoes AS (
    SELECT DISTINCT
        json_extract_string(p, '$.VesselAndVoyageInformation.VslImoNo') AS VslImoNo,
        json_extract_string(p, '$.VesselAndVoyageInformation.Voyage') AS voyage,
        json_extract_string(c, '$.MsaDeclAudtNo') AS MsaDeclAudtNo,
        json_extract_string(p, '$.VesselAndVoyageInformation.EstDeptDate') AS text
    FROM goods
),
leaving AS (
    SELECT * EXCLUDE (text), CAST(try_strptime(text, '%Y%m%d%H%M') AS TIMESTAMPTZ) AS departure
    FROM cargoes WHERE regexp_full_match(text, '[0-9]{12}') AND try_strptime(text, '%Y%m%d%H%M') IS NOT NULL
),
named AS (SELECT DISTINCT AA_RCP_NO, ORG_MSG_NO FROM danack_receipts),
decisions AS (
    SELECT DISTINCT named.AA_RCP_NO, d.CREATE_TIME, d.RCP_DESC
    FROM named JOIN danack_receipts d USING (ORG_MSG_NO)
    WHERE d.CREATE_TIME IS NOT NULL AND d.RCP_DESC <> '1'
),
latest AS (
    SELECT l.*, max(CREATE_TIME) FILTER (CREATE_TIME <= departure) AS decided_at,
        min(CREATE_TIME) FILTER (CREATE_TIME > departure AND RCP_DESC = '2') AS approved_at
    FROM leaving l LEFT JOIN decisions ON AA_RCP_NO = MsaDeclAudtNo
    GROUP BY ALL
)
SELECT VslImoNo, voyage, MsaDeclAudtNo, departure, CASE WHEN decided_at IS NULL THEN 'undecided' ELSE 'refused' END AS status, approved_at
FROM latest
WHERE decided_at IS NULL
   OR EXISTS (SELECT 1 FROM decisions WHERE AA_RCP_NO = MsaDeclAudtNo AND CREATE_TIME = decided_at AND RCP_DESC <> '2')
