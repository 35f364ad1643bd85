WITH {{decoded_events}}, {{readings}}
SELECT "partition", "offset", did,
    last("eventTime" IGNORE NULLS) OVER w AS "eventTime",
    last(odo IGNORE NULLS) OVER w AS odo,
    last(soc IGNORE NULLS) OVER w AS soc,
    last(speed IGNORE NULLS) OVER w AS speed,
    last(ignition IGNORE NULLS) OVER w AS ignition,
    strftime(make_timestamp(arrival_us), '%Y-%m-%dT%H:%M:%S.%gZ') AS ingestion_time
FROM readings
WINDOW w AS (PARTITION BY did ORDER BY arrival_us, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
