WITH {{decoded_events}}, {{readings}},
scanned AS (
    SELECT *, max(event_us) OVER (
        PARTITION BY did, name ORDER BY arrival_us, "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_us
    FROM readings
)
SELECT "partition", "offset", did, name,
    make_timestamptz(event_us) AS event_ts,
    make_timestamptz(newest_us) AS newest_before,
    (newest_us - event_us) // 1000 AS lag_ms
FROM scanned
WHERE newest_us > event_us
