-- Every record of all topics once.
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, topic, partition, "offset", timestamp, key, value
FROM (
    SELECT * FROM declaration_msgs
    UNION ALL BY NAME SELECT * FROM trial_declaration_msgs
    UNION ALL BY NAME SELECT * FROM receipt_msgs
    UNION ALL BY NAME SELECT * FROM tracking_msgs
    UNION ALL BY NAME SELECT * FROM metric_msgs
    UNION ALL BY NAME SELECT * FROM change_msgs
)
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset") = 1
