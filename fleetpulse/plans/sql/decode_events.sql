WITH {{decoded_events}}
SELECT "partition", "offset", record_ts, did, "timestamp", name, value_type, float_value,
       string_value, int_value, "eventTime", "receivedTime"
FROM decoded
