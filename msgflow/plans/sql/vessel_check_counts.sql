-- Check outcomes counted per vessel IMO number, vessel name and voyage.
WITH validated AS (
{{validated_units}}
)
SELECT VslImoNo, vslName, voyage,
       count(*) AS checked_rows,
       count(*) FILTER (WHERE res_1 = 'Y') AS certificate_y,
       count(*) FILTER (WHERE res_2 = 'Y') AS clearance_y,
       count(*) FILTER (WHERE res_3 = 'Y') AS approval_y,
       count(*) FILTER (WHERE res_1 = 'Y' AND res_2 = 'Y' AND res_3 = 'Y') AS all_y
FROM validated
GROUP BY VslImoNo, vslName, voyage
