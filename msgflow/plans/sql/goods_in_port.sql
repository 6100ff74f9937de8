-- Units and weight of each hazard class in port, looked up anew at every arrival and departure.
WITH accepted AS (
{{accepted_declarations}}
),
elements AS (SELECT unnest(CAST(pd AS JSON[])) AS p FROM accepted),
bills AS (SELECT p, unnest(CAST(json_extract(p, '$.BillOfLadingInformation') AS JSON[])) AS b FROM elements),
goods AS (SELECT p, unnest(CAST(json_extract(b, '$.DangerousCargoInformation') AS JSON[])) AS c FROM bills),
units AS (SELECT p, c, unnest(CAST(json_extract(c, '$.UnitInformation') AS JSON[])) AS u FROM goods),
texts AS (
    SELECT DISTINCT
        json_extract_string(c, '$.DgClass') AS DgClass,
        json_extract_string(p, '$.VesselAndVoyageInformation.VslImoNo') AS imo,
        json_extract_string(u, '$.UnitIdNo') AS container,
        json_extract_string(p, '$.VesselAndVoyageInformation.ArrivalDate') AS arrival,
        json_extract_string(p, '$.VesselAndVoyageInformation.EstDeptDate') AS departure,
        coalesce(round(try_cast(json_extract_string(u, '$.CtnrGrossWt') AS DECIMAL(38,10)), 2), 0) AS weight
    FROM units
),
stays AS (
    SELECT DgClass, imo, container, weight,
        CAST(try_strptime(arrival, '%Y%m%d%H%M') AS TIMESTAMPTZ) AS since, CAST(try_strptime(departure, '%Y%m%d%H%M') AS TIMESTAMPTZ) AS until
    FROM texts
    WHERE regexp_full_match(arrival, '[0-9]{12}') AND regexp_full_match(departure, '[0-9]{12}')
),
moments AS (
    SELECT DgClass, since AS moment FROM stays WHERE since < until
    UNION
    SELECT DgClass, until FROM stays WHERE since < until
),
present AS (
    SELECT m.DgClass, m.moment, s.imo, s.container, max(s.weight) AS weight, count(s.since) > 0 AS here
    FROM moments m LEFT JOIN stays s ON s.DgClass IS NOT DISTINCT FROM m.DgClass AND s.since <= m.moment AND m.moment < s.until
    GROUP BY ALL
),
levels AS (
    SELECT DgClass, moment, count(*) FILTER (here) AS units, CAST(coalesce(sum(weight), 0) AS DECIMAL(38,2)) AS gross_weight FROM present GROUP BY ALL
),
changes AS (
    SELECT *, lag(units, 1, 0) OVER w AS units_before, lag(gross_weight, 1, 0) OVER w AS weight_before
    FROM levels WINDOW w AS (PARTITION BY DgClass ORDER BY moment)
)
SELECT DgClass, moment AS since, units, gross_weight FROM changes WHERE units <> units_before OR gross_weight <> weight_before
