WITH {{decoded_events}},
instants AS (
    SELECT CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS day, name, epoch_us(record_ts) AS appended,
        CASE WHEN regexp_full_match("eventTime", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
             THEN epoch_us(TRY_CAST("eventTime" AS TIMESTAMPTZ)) END AS sent,
        CASE WHEN regexp_full_match("receivedTime", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
             THEN epoch_us(TRY_CAST("receivedTime" AS TIMESTAMPTZ)) END AS received
    FROM decoded
),
delays AS (
    SELECT day, name, 'upload' AS stage, CAST(floor((received - sent) / 1000.0) AS BIGINT) AS delay FROM instants
    UNION ALL
    SELECT day, name, 'ingest', CAST(floor((appended - received) / 1000.0) AS BIGINT) FROM instants
)
SELECT day, name, stage, count(*) AS records, count(*) - count(delay) AS missing,
    list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) * 50 + 99) // 100] AS p50_ms,
    list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) * 95 + 99) // 100] AS p95_ms,
    list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) * 99 + 99) // 100] AS p99_ms,
    max(delay) AS max_ms
FROM delays
GROUP BY day, name, stage
