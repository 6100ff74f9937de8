-- The whole declaration topic, earliest to latest offset.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM declaration_msgs
