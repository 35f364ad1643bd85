-- The last delivery of each business key, of known devices.
kept AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY did, "timestamp", name ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) = 1
)
