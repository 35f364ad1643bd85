WITH {{decoded_events}}, {{readings}},
per_device AS (
    SELECT did, max(event_us) AS device_us,
        max(event_us) FILTER (WHERE odo IS NOT NULL) AS odometer,
        max(event_us) FILTER (WHERE soc IS NOT NULL) AS soc_us,
        max(event_us) FILTER (WHERE speed IS NOT NULL) AS speed_us,
        max(event_us) FILTER (WHERE ignition IS NOT NULL) AS ignition_us
    FROM readings
    GROUP BY did
),
long_form AS (
    SELECT did, device_us, 'odometer' AS sensor_name, odometer AS last_us FROM per_device
    UNION ALL SELECT did, device_us, 'soc', soc_us FROM per_device
    UNION ALL SELECT did, device_us, 'speed', speed_us FROM per_device
    UNION ALL SELECT did, device_us, 'ignition_status', ignition_us FROM per_device
)
SELECT did, sensor_name, make_timestamptz(last_us) AS last_reading_ts, make_timestamptz(device_us) AS device_last_ts,
    (device_us - last_us) // 1000 AS silent_ms
FROM long_form
WHERE last_us IS NOT NULL AND (device_us - last_us) // 1000 > 86400000
