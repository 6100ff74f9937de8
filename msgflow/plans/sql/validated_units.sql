-- The declared units with the certificate (res_1), clearance (res_2),
-- cargo declaration number (ORG_MSG_NO) and approval (res_3) checks, each a
-- left join that repeats a unit per matching reference row.
WITH units AS (
{{declared_units}}
),
latest AS (
    SELECT ORG_MSG_NO, RCP_DESC
    FROM (
        SELECT ORG_MSG_NO, RCP_DESC,
               rank() OVER (PARTITION BY ORG_MSG_NO ORDER BY CREATE_TIME DESC NULLS LAST) AS r
        FROM danack_receipts
        WHERE RCP_DESC IS NOT NULL AND RCP_DESC <> '1'
    )
    WHERE r = 1
)
SELECT u.*,
       CASE WHEN c.FILE_NAME IS NOT NULL AND c.FILE_NAME <> '' THEN 'Y' ELSE 'N' END AS res_1,
       CASE WHEN s.CHECK_STATE = '0' THEN 'Y' ELSE 'N' END AS res_2,
       r.ORG_MSG_NO,
       CASE WHEN l.RCP_DESC = '2' THEN 'Y' ELSE 'N' END AS res_3
FROM units u
LEFT JOIN packing_certs c ON u.CertCtnrztnNo = c.CTNR_PACKING_CERT_NO AND u.ctnNo = c.CTNR_NO
LEFT JOIN cert_schedule s ON u.ctnNo = s.CTN_NO AND u.CertCtnrztnNo = s.CONTAIN_CERT
LEFT JOIN danack_receipts r ON u.vesselDeclarationPreNo = r.AA_RCP_NO
LEFT JOIN latest l ON r.ORG_MSG_NO = l.ORG_MSG_NO
