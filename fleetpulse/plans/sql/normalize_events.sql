WITH {{decoded_events}}
SELECT "partition", "offset", record_ts, did AS did_key, did, "timestamp", name AS sensor_name,
       value_type, string_value, int_value, float_value, "eventTime", "receivedTime",
       strftime(make_timestamp(epoch_us(record_ts)), '%Y-%m-%dT%H:%M:%S.%gZ') AS "dbIngestion_time"
FROM decoded
