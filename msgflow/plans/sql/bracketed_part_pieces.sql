-- Per user action with a non-empty part list: the list written as compact
-- JSON objects {"code":...,"uname":...} (absent members left out), its outer
-- brackets stripped and the text cut at every '},{'.
WITH actions AS (
    SELECT row_number() OVER () AS aid, CAST(value AS JSON) AS j
    FROM action_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.actionInfo.partList') = 'ARRAY'
      AND json_array_length(value, '$.actionInfo.partList') > 0
),
parts AS (
    SELECT aid, j,
           unnest(CAST(json_extract(j, '$.actionInfo.partList') AS JSON[])) AS p,
           generate_subscripts(CAST(json_extract(j, '$.actionInfo.partList') AS JSON[]), 1) AS pos
    FROM actions
),
pieces AS (
    SELECT aid, j, pos,
           '{' || concat_ws(',',
               CASE WHEN json_extract_string(p, '$.code') IS NOT NULL
                    THEN '"code":' || CAST(to_json(json_extract_string(p, '$.code')) AS VARCHAR) END,
               CASE WHEN json_extract_string(p, '$.uname') IS NOT NULL
                    THEN '"uname":' || CAST(to_json(json_extract_string(p, '$.uname')) AS VARCHAR) END
           ) || '}' AS piece
    FROM parts
),
texts AS (
    SELECT aid, any_value(json_extract_string(j, '$.username')) AS username,
           string_agg(piece, ',' ORDER BY pos) AS inner_text
    FROM pieces
    GROUP BY aid
)
SELECT username, string_split(replace(inner_text, '},{', '}' || chr(1) || '{'), chr(1)) AS parts
FROM texts
