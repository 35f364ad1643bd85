WITH {{decoded_events}}
SELECT "partition", "offset", record_ts, value, reason
FROM verdict
WHERE reason IS NOT NULL
