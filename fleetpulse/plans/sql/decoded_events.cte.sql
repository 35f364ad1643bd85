-- Decodable records of signal_log, one row per (partition, offset), typed.
records AS (
    SELECT DISTINCT key, value, "partition", "offset", "timestamp" AS record_ts
    FROM signal_log
),
parsed AS (
    SELECT *,
        CASE WHEN value IS NOT NULL AND value <> '' AND json_valid(value)
                  AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM records
),
typed AS (
    SELECT *,
        json_type(j, '$.timestamp') AS ts_type,
        json_extract_string(j, '$.timestamp') AS ts_text,
        json_type(j, '$.float_value') AS fv_type,
        json_extract_string(j, '$.float_value') AS fv_text
    FROM parsed
),
verdict AS (
    SELECT *,
        CASE
            WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN 'empty record'
            WHEN j IS NULL AND ltrim(value) LIKE '{%' THEN 'malformed JSON'
            WHEN j IS NULL THEN 'not a JSON object'
            WHEN ts_type IS NOT NULL AND ts_type <> 'NULL'
                 AND NOT (ts_type IN ('BIGINT', 'UBIGINT')
                          OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '\s*[+-]?[0-9]+\s*')))
                THEN 'timestamp is not an integer'
            WHEN fv_type IS NOT NULL AND fv_type <> 'NULL'
                 AND NOT (fv_type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                          OR (fv_type = 'VARCHAR' AND TRY_CAST(fv_text AS DOUBLE) IS NOT NULL))
                THEN 'float_value is not a number'
        END AS reason
    FROM typed
),
decoded AS (
    SELECT "partition", "offset", record_ts, key,
        json_extract_string(j, '$.did') AS did,
        TRY_CAST(regexp_extract(ts_text, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS "timestamp",
        json_extract_string(j, '$.name') AS name,
        json_extract_string(j, '$.value_type') AS value_type,
        TRY_CAST(fv_text AS DOUBLE) AS float_value,
        json_extract_string(j, '$.string_value') AS string_value,
        json_extract_string(j, '$.int_value') AS int_value,
        json_extract_string(j, '$.eventTime') AS "eventTime",
        json_extract_string(j, '$.receivedTime') AS "receivedTime"
    FROM verdict
    WHERE reason IS NULL
)
