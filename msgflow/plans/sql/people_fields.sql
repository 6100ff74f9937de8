-- Headerless "name,age" lines: text before the first comma, and the text
-- between the first and second comma (NULL without a comma).
SELECT
    string_split(value, ',')[1] AS name,
    CASE WHEN strpos(value, ',') = 0 THEN NULL ELSE string_split(value, ',')[2] END AS age
FROM person_lines
