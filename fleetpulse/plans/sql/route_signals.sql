WITH {{decoded_events}},
routed AS (
    SELECT *,
        CASE WHEN name = 'odometer' THEN float_value END AS odo,
        CASE WHEN name = 'soc' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS soc,
        CASE WHEN name = 'speed' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS speed,
        CASE WHEN name = 'ignition_status' THEN TRY_CAST(regexp_extract(int_value, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS ignition
    FROM decoded
)
SELECT "partition", "offset", did, name AS sensor_name, odo, soc, speed, ignition FROM routed
