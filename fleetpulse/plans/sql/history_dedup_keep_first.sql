WITH {{decoded_events}}
SELECT did, "timestamp", name AS sensor_name,
    first(value_type ORDER BY record_ts, "partition", "offset") AS value_type,
    first(string_value ORDER BY record_ts, "partition", "offset") AS string_value,
    first(int_value ORDER BY record_ts, "partition", "offset") AS int_value,
    first(float_value ORDER BY record_ts, "partition", "offset") AS float_value,
    first("eventTime" ORDER BY record_ts, "partition", "offset") AS "eventTime",
    first("receivedTime" ORDER BY record_ts, "partition", "offset") AS "receivedTime",
    strftime(make_timestamp(min(epoch_us(record_ts))), '%Y-%m-%dT%H:%M:%S.%gZ') AS "dbIngestion_time"
FROM decoded
GROUP BY did, "timestamp", name
