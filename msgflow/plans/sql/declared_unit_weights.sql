-- Declared gross weight and package totals per vessel name, voyage, bill and
-- container; each text is read as a decimal number, unreadable text is
-- skipped, and the sum is rounded to two places.
WITH units AS (
{{declared_units}}
)
SELECT vslName, voyage, billNo, ctnNo,
       CAST(sum(TRY_CAST(CtnrGrossWt AS DECIMAL(38, 10))) AS DECIMAL(38, 2)) AS total_weight,
       CAST(sum(TRY_CAST(PkgQtyInCtnr AS DECIMAL(38, 10))) AS DECIMAL(38, 2)) AS total_packages
FROM units
GROUP BY vslName, voyage, billNo, ctnNo
