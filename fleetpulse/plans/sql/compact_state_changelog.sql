WITH newest AS (
    SELECT key, arg_max(struct_pack(p := "partition", o := "offset", v := value), ("offset", "partition")) AS n
    FROM state_changelog
    GROUP BY key
)
SELECT key, n.p AS "partition", n.o AS "offset",
    json_extract_string(n.v, '$.did') AS did,
    json_extract_string(n.v, '$.eventTime') AS "eventTime",
    TRY_CAST(json_extract_string(n.v, '$.odo') AS DOUBLE) AS odo,
    TRY_CAST(json_extract_string(n.v, '$.soc') AS BIGINT) AS soc,
    TRY_CAST(json_extract_string(n.v, '$.speed') AS BIGINT) AS speed,
    TRY_CAST(json_extract_string(n.v, '$.ignition') AS BIGINT) AS ignition,
    json_extract_string(n.v, '$.ingestion_time') AS ingestion_time
FROM newest
WHERE n.v IS NOT NULL
