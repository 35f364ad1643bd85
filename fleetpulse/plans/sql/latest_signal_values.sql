WITH {{decoded_events}}, {{readings}},
long_form AS (
    SELECT did, name AS sensor_name, "partition", "offset", record_ts, arrival_us,
        COALESCE(odo, CAST(soc AS DOUBLE), CAST(speed AS DOUBLE), CAST(ignition AS DOUBLE)) AS value
    FROM readings
    WHERE name IN ('odometer', 'soc', 'speed', 'ignition_status')
)
SELECT did, sensor_name,
    last(value ORDER BY arrival_us, "partition", "offset") AS value,
    last("partition" ORDER BY arrival_us, "partition", "offset") AS "partition",
    last("offset" ORDER BY arrival_us, "partition", "offset") AS "offset",
    last(record_ts ORDER BY arrival_us, "partition", "offset") AS record_ts
FROM long_form
WHERE value IS NOT NULL
GROUP BY did, sensor_name
