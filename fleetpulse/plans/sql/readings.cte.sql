-- Decoded events with a device id, their readings and both orderings.
readings AS (
    SELECT *,
        CASE WHEN name = 'odometer' THEN float_value END AS odo,
        CASE WHEN name = 'soc' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS soc,
        CASE WHEN name = 'speed' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS speed,
        CASE WHEN name = 'ignition_status' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS ignition,
        epoch_us(record_ts) AS arrival_us,
        COALESCE(
            CASE WHEN regexp_full_match("eventTime", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
                 THEN epoch_us(TRY_CAST("eventTime" AS TIMESTAMPTZ)) END,
            "timestamp" * 1000,
            epoch_us(record_ts)) AS event_us
    FROM decoded
    WHERE did IS NOT NULL
)
