-- The declared units with res_1: 'Y' per matching certificate with a filed
-- document, 'N' otherwise or without a match.
WITH units AS (
{{declared_units}}
)
SELECT u.*, CASE WHEN c.FILE_NAME IS NOT NULL AND c.FILE_NAME <> '' THEN 'Y' ELSE 'N' END AS res_1
FROM units u
LEFT JOIN packing_certs c ON u.CertCtnrztnNo = c.CTNR_PACKING_CERT_NO AND u.ctnNo = c.CTNR_NO
