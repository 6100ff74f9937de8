-- People lines whose second field is a whole number of 32 bits.
WITH fields AS (
    SELECT string_split(value, ',')[1] AS name, trim(string_split(value, ',')[2], ' ') AS age
    FROM person_lines
)
SELECT name, TRY_CAST(age AS INTEGER) AS age
FROM fields
WHERE regexp_full_match(age, '[+-]?[0-9]+') AND TRY_CAST(age AS INTEGER) IS NOT NULL
