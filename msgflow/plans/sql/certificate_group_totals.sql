-- Every certificate row with the package and weight totals of its vessel,
-- voyage, IMO, container and bill group.
SELECT *,
       CAST(sum(PKG_TTL_NBR) OVER g AS DECIMAL(28, 0)) AS PKG_TTL_NBR_sum,
       CAST(sum(TTL_WT) OVER g AS DECIMAL(28, 2)) AS TTL_WT_sum
FROM packing_certs
WINDOW g AS (PARTITION BY VSL_NAME, VOYAGE, VSL_IMO_NO, CTNR_NO, BL_NO)
