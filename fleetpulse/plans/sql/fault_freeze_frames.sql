WITH {{decoded_events}}, {{readings}}, {{kept}},
known AS (
    SELECT "partition", "offset", did, name, make_timestamp(event_us) AS event_ts, string_value AS code,
        last_value(odo IGNORE NULLS) OVER earlier AS odo,
        make_timestamp(last_value(CASE WHEN odo IS NOT NULL THEN event_us END IGNORE NULLS) OVER earlier) AS odo_ts,
        last_value(soc IGNORE NULLS) OVER earlier AS soc,
        make_timestamp(last_value(CASE WHEN soc IS NOT NULL THEN event_us END IGNORE NULLS) OVER earlier) AS soc_ts,
        last_value(speed IGNORE NULLS) OVER earlier AS speed,
        make_timestamp(last_value(CASE WHEN speed IS NOT NULL THEN event_us END IGNORE NULLS) OVER earlier) AS speed_ts,
        last_value(ignition IGNORE NULLS) OVER earlier AS ignition,
        make_timestamp(last_value(CASE WHEN ignition IS NOT NULL THEN event_us END IGNORE NULLS) OVER earlier) AS ignition_ts
    FROM kept
    WINDOW earlier AS (PARTITION BY did ORDER BY event_us, arrival_us, "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCLUDE (name) FROM known WHERE name = 'fault_code'
