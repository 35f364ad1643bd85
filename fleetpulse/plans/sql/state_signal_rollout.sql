WITH {{decoded_events}}, {{readings}}, picked AS (SELECT * FROM readings), {{state_rows}},
added AS (
    SELECT did,
        last(string_value ORDER BY arrival_us, "partition", "offset")
            FILTER (WHERE name = 'fault_code' AND string_value IS NOT NULL) AS fault_code,
        last(TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) ORDER BY arrival_us, "partition", "offset")
            FILTER (WHERE name = 'tyre_pressure' AND
                TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL) AS tyre_pressure
    FROM readings
    GROUP BY did
)
SELECT did, "eventTime", odo, CAST(soc AS BIGINT) AS soc, CAST(speed AS BIGINT) AS speed,
       CAST(ignition AS BIGINT) AS ignition, fault_code, tyre_pressure, ingestion_time
FROM arrival_state JOIN added USING (did)
UNION ALL
SELECT s.did, s."eventTime", s.odo, s.soc, s.speed, s.ignition, NULL, NULL, s.ingestion_time
FROM state_store s WHERE s.did NOT IN (SELECT did FROM arrival_state)
