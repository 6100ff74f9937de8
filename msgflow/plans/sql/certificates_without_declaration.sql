-- Packing certificates whose number and container no declared unit has.
WITH units AS (
{{declared_units}}
)
SELECT p.*
FROM packing_certs p
WHERE NOT EXISTS (
    SELECT 1 FROM units u WHERE u."CertCtnrztnNo" = p."CTNR_PACKING_CERT_NO" AND u."ctnNo" = p."CTNR_NO"
)
