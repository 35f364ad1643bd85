WITH rows AS (
    SELECT *,
        CASE WHEN sensor_name = 'odometer' THEN float_value END AS odo,
        CASE WHEN sensor_name = 'soc' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS soc,
        CASE WHEN sensor_name = 'speed' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS speed,
        CASE WHEN sensor_name = 'ignition_status' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS ignition,
        COALESCE(
            CASE WHEN regexp_full_match("eventTime", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
                 THEN epoch_us(TRY_CAST("eventTime" AS TIMESTAMPTZ)) END,
            "timestamp" * 1000) AS t
    FROM history_store
    WHERE did IS NOT NULL
)
SELECT did,
    last("eventTime" ORDER BY t NULLS FIRST, "timestamp" NULLS FIRST, "dbIngestion_time" NULLS FIRST, sensor_name NULLS FIRST) FILTER (WHERE "eventTime" IS NOT NULL) AS "eventTime",
    last(odo ORDER BY t NULLS FIRST, "timestamp" NULLS FIRST, "dbIngestion_time" NULLS FIRST, sensor_name NULLS FIRST) FILTER (WHERE odo IS NOT NULL) AS odo,
    last(soc ORDER BY t NULLS FIRST, "timestamp" NULLS FIRST, "dbIngestion_time" NULLS FIRST, sensor_name NULLS FIRST) FILTER (WHERE soc IS NOT NULL) AS soc,
    last(speed ORDER BY t NULLS FIRST, "timestamp" NULLS FIRST, "dbIngestion_time" NULLS FIRST, sensor_name NULLS FIRST) FILTER (WHERE speed IS NOT NULL) AS speed,
    last(ignition ORDER BY t NULLS FIRST, "timestamp" NULLS FIRST, "dbIngestion_time" NULLS FIRST, sensor_name NULLS FIRST) FILTER (WHERE ignition IS NOT NULL) AS ignition,
    last("dbIngestion_time" ORDER BY t NULLS FIRST, "timestamp" NULLS FIRST, "dbIngestion_time" NULLS FIRST, sensor_name NULLS FIRST) AS ingestion_time
FROM rows
GROUP BY did
