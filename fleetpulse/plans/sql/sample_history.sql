SELECT * FROM history_store
ORDER BY did NULLS FIRST, sensor_name NULLS FIRST, "timestamp" NULLS FIRST
LIMIT 3
