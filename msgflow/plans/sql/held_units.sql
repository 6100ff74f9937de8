-- Declared units that fail a check in at least one row, with the checks all their rows pass.
WITH checked AS (
{{validated_units}}
)
SELECT "VslImoNo", voyage, "billNo", "vesselDeclarationPreNo", "ctnNo", "CertCtnrztnNo",
       min(res_1) AS res_1, min(res_2) AS res_2, min(res_3) AS res_3
FROM checked
GROUP BY ALL
HAVING min(res_1) = 'N' OR min(res_2) = 'N' OR min(res_3) = 'N'
