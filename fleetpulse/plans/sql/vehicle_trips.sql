WITH {{decoded_events}}, {{readings}}, {{kept}},
steps AS (
    SELECT *, CASE WHEN ignition IN (0, 1) THEN ignition END AS ign FROM kept
),
known AS (
    SELECT *, last_value(ign IGNORE NULLS) OVER (
        PARTITION BY did ORDER BY event_us, arrival_us, "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM steps
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE ign = 1 AND COALESCE(previous, 0) = 0) OVER (
        PARTITION BY did ORDER BY event_us, arrival_us, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS trip
    FROM known
),
driven AS (
    SELECT *, count(*) FILTER (WHERE ign = 0) OVER (
        PARTITION BY did, trip ORDER BY event_us, arrival_us, "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stops_before
    FROM numbered
    WHERE trip > 0
)
SELECT did,
    first("partition" ORDER BY event_us, arrival_us, "partition", "offset") AS "partition",
    first("offset" ORDER BY event_us, arrival_us, "partition", "offset") AS "offset",
    make_timestamp(min(event_us)) AS start_ts,
    make_timestamp(max(event_us) FILTER (WHERE ign = 0)) AS end_ts,
    last(odo ORDER BY event_us, arrival_us, "partition", "offset") FILTER (WHERE odo IS NOT NULL)
        - first(odo ORDER BY event_us, arrival_us, "partition", "offset") FILTER (WHERE odo IS NOT NULL) AS distance_km,
    max(speed) AS max_speed
FROM driven
WHERE stops_before = 0
GROUP BY did, trip
