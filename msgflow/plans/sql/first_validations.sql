-- The first 20 check results in ascending order of all columns, NULLs first.
SELECT *
FROM (
{{validated_units}}
)
ORDER BY ALL NULLS FIRST
LIMIT 20
