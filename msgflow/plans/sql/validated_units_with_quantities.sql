-- The check results with res_4 of the unit's quantity group (NULL keys
-- compared as equal for this lookup).
WITH validated AS (
{{validated_units}}
),
quantities AS (
{{quantity_comparison}}
)
SELECT v.*, q.res_4
FROM validated v
LEFT JOIN quantities q
  ON v.vslName IS NOT DISTINCT FROM q.vslName AND v.voyage IS NOT DISTINCT FROM q.voyage
 AND v.VslImoNo IS NOT DISTINCT FROM q.VslImoNo AND v.billNo IS NOT DISTINCT FROM q.billNo
 AND v.ctnNo IS NOT DISTINCT FROM q.ctnNo
