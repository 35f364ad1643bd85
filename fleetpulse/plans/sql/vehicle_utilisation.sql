WITH {{decoded_events}}, {{readings}}, {{kept}},
spans AS (
    SELECT did, event_us AS begin_us, lead(event_us) OVER (PARTITION BY did ORDER BY event_us, arrival_us, "partition", "offset") AS end_us,
        last_value(CASE WHEN ignition IN (0, 1) THEN ignition END IGNORE NULLS) OVER earlier AS ign,
        last_value(speed IGNORE NULLS) OVER earlier AS pace
    FROM kept
    WINDOW earlier AS (PARTITION BY did ORDER BY event_us, arrival_us, "partition", "offset" ROWS UNBOUNDED PRECEDING)
),
days AS (
    SELECT CAST(day AS DATE) AS day, epoch_us(day) AS from_us, epoch_us(day) + 86400000000 AS to_us
    FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-30', INTERVAL 1 DAY) AS d(day)
),
spent AS (
    SELECT did, day, (least(end_us, to_us) - greatest(begin_us, from_us)) / 3600000000.0 AS hours,
        CASE WHEN ign = 0 THEN 'parked' WHEN ign = 1 AND pace > 0 THEN 'driving'
             WHEN ign = 1 AND pace <= 0 THEN 'idling' ELSE 'unknown' END AS mode
    FROM spans JOIN days ON begin_us < to_us AND end_us > from_us AND begin_us < end_us
)
SELECT did, day,
    COALESCE(sum(hours) FILTER (WHERE mode = 'driving'), 0) AS driving_hours,
    COALESCE(sum(hours) FILTER (WHERE mode = 'idling'), 0) AS idling_hours,
    COALESCE(sum(hours) FILTER (WHERE mode = 'parked'), 0) AS parked_hours,
    COALESCE(sum(hours) FILTER (WHERE mode = 'unknown'), 0) AS unknown_hours
FROM spent
GROUP BY did, day
