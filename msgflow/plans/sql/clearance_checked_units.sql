-- The declared units with res_2: 'Y' per matching clearance result '0'.
WITH units AS (
{{declared_units}}
)
SELECT u.*, CASE WHEN s.CHECK_STATE = '0' THEN 'Y' ELSE 'N' END AS res_2
FROM units u
LEFT JOIN cert_schedule s ON u.ctnNo = s.CTN_NO AND u.CertCtnrztnNo = s.CONTAIN_CERT
