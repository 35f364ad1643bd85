WITH {{decoded_events}}, {{readings}}
SELECT did,
    last("eventTime" ORDER BY arrival_us, "partition", "offset") FILTER (WHERE "eventTime" IS NOT NULL) AS "eventTime",
    last(odo ORDER BY arrival_us, "partition", "offset") FILTER (WHERE odo IS NOT NULL) AS odo,
    last(soc ORDER BY arrival_us, "partition", "offset") FILTER (WHERE soc IS NOT NULL) AS soc,
    last(speed ORDER BY arrival_us, "partition", "offset") FILTER (WHERE speed IS NOT NULL) AS speed,
    last(ignition ORDER BY arrival_us, "partition", "offset") FILTER (WHERE ignition IS NOT NULL) AS ignition,
    strftime(make_timestamp(max(arrival_us)), '%Y-%m-%dT%H:%M:%S.%gZ') AS ingestion_time
FROM readings
GROUP BY did
