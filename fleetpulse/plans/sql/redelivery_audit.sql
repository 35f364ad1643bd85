WITH {{decoded_events}}
SELECT did, name, "timestamp",
    count(*) AS deliveries,
    count(DISTINCT (did, "timestamp", name, value_type, float_value, string_value, int_value, "eventTime", "receivedTime")) AS payloads,
    min(record_ts) AS first_record_ts,
    max(record_ts) AS last_record_ts
FROM decoded
GROUP BY did, name, "timestamp"
HAVING count(*) > 1
