-- Actions of every user and the parts these list, 0 where there are none.
WITH actions AS (
    SELECT CAST(value AS JSON) AS j
    FROM action_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
counted AS (
    SELECT TRY_CAST(json_extract_string(j, '$.actionInfo.id') AS BIGINT) AS id,
           count(*) AS actions,
           sum(json_array_length(j, '$.actionInfo.partList')) AS parts
    FROM actions
    WHERE regexp_full_match(json_extract_string(j, '$.actionInfo.id'), '-?[0-9]+')
    GROUP BY 1
)
SELECT u.id, u.login_name, coalesce(c.actions, 0) AS actions, CAST(coalesce(c.parts, 0) AS BIGINT) AS parts
FROM user_info u
LEFT JOIN counted c ON u.id = c.id
