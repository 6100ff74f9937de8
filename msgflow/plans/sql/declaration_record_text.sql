-- Declaration records with their payload decoded as UTF-8 text.
SELECT topic, "partition", "offset", "timestamp", decode(value) AS value
FROM declaration_msgs
