WITH {{decoded_events}}, {{readings}}, picked AS (SELECT * FROM readings), {{state_rows}},
history_keys AS (
    SELECT did, "timestamp", name AS sensor_name FROM decoded
    UNION
    SELECT did, "timestamp", sensor_name FROM history_store
),
state_rows AS (
    SELECT did FROM arrival_state
    UNION
    SELECT did FROM state_store
)
SELECT 'history' AS target, (SELECT count(*) FROM history_keys) AS row_count
UNION ALL
SELECT 'state', (SELECT count(*) FROM state_rows)
