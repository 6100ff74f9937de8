-- Declared package and weight totals per (vslName, voyage, VslImoNo, billNo,
-- ctnNo) against certificate totals of the same vessel, voyage, IMO, bill
-- and container; res_4 is 'Y' when a certificate group exists, both sums
-- agree and are present, and the non-NULL container types of both groups
-- are one single value.
WITH units AS (
{{declared_units}}
),
declared AS (
    SELECT vslName, voyage, VslImoNo, billNo, ctnNo,
           CAST(sum(TRY_CAST(PkgQtyInCtnr AS DECIMAL(38, 10))) AS DECIMAL(38, 2)) AS decl_packages,
           CAST(sum(TRY_CAST(CtnrGrossWt AS DECIMAL(38, 10))) AS DECIMAL(38, 2)) AS decl_weight,
           min(CtnrSizeType) AS dmin, max(CtnrSizeType) AS dmax
    FROM units
    GROUP BY vslName, voyage, VslImoNo, billNo, ctnNo
),
certs AS (
    SELECT VSL_NAME, VOYAGE, VSL_IMO_NO, BL_NO, CTNR_NO,
           CAST(sum(PKG_TTL_NBR) AS DECIMAL(38, 2)) AS cert_packages,
           CAST(sum(TTL_WT) AS DECIMAL(38, 2)) AS cert_weight,
           min(CTNR_SIZE_TYPE) AS cmin, max(CTNR_SIZE_TYPE) AS cmax
    FROM packing_certs
    GROUP BY VSL_NAME, VOYAGE, VSL_IMO_NO, BL_NO, CTNR_NO
)
SELECT d.vslName, d.voyage, d.VslImoNo, d.billNo, d.ctnNo,
       d.decl_packages, d.decl_weight, c.cert_packages, c.cert_weight,
       CASE WHEN c.VSL_NAME IS NOT NULL
                 AND d.decl_packages = c.cert_packages
                 AND d.decl_weight = c.cert_weight
                 AND least(d.dmin, c.cmin) IS NOT NULL
                 AND least(d.dmin, c.cmin) = greatest(d.dmax, c.cmax)
            THEN 'Y' ELSE 'N' END AS res_4
FROM declared d
LEFT JOIN certs c
  ON d.vslName = c.VSL_NAME AND d.voyage = c.VOYAGE AND d.VslImoNo = c.VSL_IMO_NO
 AND d.billNo = c.BL_NO AND d.ctnNo = c.CTNR_NO
