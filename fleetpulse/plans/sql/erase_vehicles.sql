WITH records AS (
    SELECT 'signal_log' AS target, key, value FROM signal_log
    UNION ALL
    SELECT 'state_changelog', key, value FROM state_changelog
),
named AS (
    SELECT target, COALESCE(key IN ('7781', '100007'), false) OR COALESCE(
        CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
             THEN json_extract_string(value::JSON, '$.did') IN ('7781', '100007')
             ELSE contains(value, '7781') OR contains(value, '100007') END, false) AS listed
    FROM records
    UNION ALL
    SELECT 'history_store', COALESCE(did IN ('7781', '100007'), false) FROM history_store
    UNION ALL
    SELECT 'state_store', COALESCE(did IN ('7781', '100007'), false) FROM state_store
)
SELECT target, count(*) FILTER (WHERE listed) AS removed, count(*) FILTER (WHERE NOT listed) AS kept
FROM named
GROUP BY target
