WITH {{decoded_events}}
SELECT did, "timestamp", name AS sensor_name,
    last(value_type ORDER BY record_ts, "partition", "offset") AS value_type,
    last(string_value ORDER BY record_ts, "partition", "offset") AS string_value,
    last(int_value ORDER BY record_ts, "partition", "offset") AS int_value,
    last(float_value ORDER BY record_ts, "partition", "offset") AS float_value,
    last("eventTime" ORDER BY record_ts, "partition", "offset") AS "eventTime",
    last("receivedTime" ORDER BY record_ts, "partition", "offset") AS "receivedTime",
    strftime(make_timestamp(max(epoch_us(record_ts))), '%Y-%m-%dT%H:%M:%S.%gZ') AS "dbIngestion_time"
FROM decoded
GROUP BY did, "timestamp", name
