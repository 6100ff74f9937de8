-- Certificates whose two numbers differ from those of an open unit by one character at most.
WITH declared AS (
    SELECT DISTINCT billNo, ctnNo, CertCtnrztnNo FROM (
{{declared_units}}
    ) WHERE ctnNo IS NOT NULL AND CertCtnrztnNo IS NOT NULL
),
certificates AS (SELECT DISTINCT CTNR_PACKING_CERT_NO, CTNR_NO FROM packing_certs),
open_units AS (
    SELECT * FROM declared
    WHERE NOT EXISTS (SELECT 1 FROM certificates WHERE CTNR_NO = ctnNo AND CTNR_PACKING_CERT_NO = CertCtnrztnNo)
),
pairs AS (
    SELECT *,
        levenshtein(upper(replace(ctnNo, ' ', '')), upper(replace(CTNR_NO, ' ', '')))
        + levenshtein(upper(replace(CertCtnrztnNo, ' ', '')), upper(replace(CTNR_PACKING_CERT_NO, ' ', ''))) AS mistakes
    FROM open_units CROSS JOIN certificates
)
SELECT billNo, ctnNo, CertCtnrztnNo, CTNR_PACKING_CERT_NO, CTNR_NO, CAST(mistakes AS INTEGER) AS mistakes
FROM pairs WHERE mistakes <= 1
