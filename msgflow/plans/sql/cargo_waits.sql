-- First declaration and first receipt of each declared cargo, and the whole seconds between.
WITH accepted AS (
{{accepted_declarations}}
),
positions AS (
    SELECT row_number() OVER () AS rid, timestamp FROM declaration_msgs
),
elements AS (SELECT rid, unnest(CAST(pd AS JSON[])) AS p FROM accepted),
bills AS (SELECT rid, unnest(CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[])) AS b FROM elements),
cargoes AS (SELECT rid, unnest(CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[])) AS c FROM bills),
declared AS (
    SELECT json_extract_string(c, '$.MsaDeclAudtNo') AS number, min(timestamp) AS declared_at
    FROM cargoes JOIN positions USING (rid)
    WHERE number <> ''
    GROUP BY number
),
receipt_bills AS (
{{receipt_bill_elements}}
),
named AS (
    SELECT received_at, unnest(CAST(json_extract(bill, '$.DangerousCargoInformation') AS JSON[])) AS cargo
    FROM receipt_bills WHERE json_type(bill, '$.DangerousCargoInformation') = 'ARRAY'
),
answered AS (
    SELECT json_extract_string(cargo, '$.DgrgdAuditRcpNo') AS number, min(received_at) AS answered_at FROM named GROUP BY number
)
SELECT number AS MsaDeclAudtNo, declared_at, answered_at, CAST(trunc((epoch_us(answered_at) - epoch_us(declared_at)) / 1e6) AS BIGINT) AS response_seconds
FROM declared LEFT JOIN answered USING (number)
