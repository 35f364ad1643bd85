WITH {{decoded_events}}, {{readings}}
SELECT "partition", "offset", did,
    arg_max("eventTime", (event_us, arrival_us, "partition", "offset")) FILTER (WHERE "eventTime" IS NOT NULL) OVER w AS "eventTime",
    arg_max(odo, (event_us, arrival_us, "partition", "offset")) FILTER (WHERE odo IS NOT NULL) OVER w AS odo,
    arg_max(soc, (event_us, arrival_us, "partition", "offset")) FILTER (WHERE soc IS NOT NULL) OVER w AS soc,
    arg_max(speed, (event_us, arrival_us, "partition", "offset")) FILTER (WHERE speed IS NOT NULL) OVER w AS speed,
    arg_max(ignition, (event_us, arrival_us, "partition", "offset")) FILTER (WHERE ignition IS NOT NULL) OVER w AS ignition,
    strftime(make_timestamp(arg_max(arrival_us, (event_us, arrival_us, "partition", "offset")) OVER w), '%Y-%m-%dT%H:%M:%S.%gZ') AS ingestion_time
FROM readings
WINDOW w AS (PARTITION BY did ORDER BY arrival_us, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
