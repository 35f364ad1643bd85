WITH records AS (SELECT DISTINCT key, value, "partition", "offset" FROM state_changelog)
SELECT key, "partition", "offset",
    json_extract_string(value, '$.did') AS did,
    json_extract_string(value, '$.eventTime') AS "eventTime",
    TRY_CAST(json_extract_string(value, '$.odo') AS DOUBLE) AS odo,
    TRY_CAST(json_extract_string(value, '$.soc') AS BIGINT) AS soc,
    TRY_CAST(json_extract_string(value, '$.speed') AS BIGINT) AS speed,
    TRY_CAST(json_extract_string(value, '$.ignition') AS BIGINT) AS ignition,
    json_extract_string(value, '$.ingestion_time') AS ingestion_time
FROM records
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
