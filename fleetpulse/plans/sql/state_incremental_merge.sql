WITH {{decoded_events}}, {{readings}},
merged_rows AS (
    SELECT did, 1 AS tier, arrival_us, "partition", "offset", "eventTime", odo,
           CAST(soc AS BIGINT) AS soc, CAST(speed AS BIGINT) AS speed, CAST(ignition AS BIGINT) AS ignition,
           strftime(make_timestamp(arrival_us), '%Y-%m-%dT%H:%M:%S.%gZ') AS ingestion_time
    FROM readings
    UNION ALL
    SELECT did, 0, NULL, NULL, NULL, "eventTime", odo, soc, speed, ignition, ingestion_time
    FROM state_store
)
SELECT did,
    last("eventTime" ORDER BY tier, arrival_us NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST) FILTER (WHERE "eventTime" IS NOT NULL) AS "eventTime",
    last(odo ORDER BY tier, arrival_us NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST) FILTER (WHERE odo IS NOT NULL) AS odo,
    last(soc ORDER BY tier, arrival_us NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST) FILTER (WHERE soc IS NOT NULL) AS soc,
    last(speed ORDER BY tier, arrival_us NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST) FILTER (WHERE speed IS NOT NULL) AS speed,
    last(ignition ORDER BY tier, arrival_us NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST) FILTER (WHERE ignition IS NOT NULL) AS ignition,
    last(ingestion_time ORDER BY tier, arrival_us NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST) AS ingestion_time
FROM merged_rows
GROUP BY did
