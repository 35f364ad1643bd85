WITH {{decoded_events}}, {{readings}}, {{kept}},
days AS (
    SELECT did, CAST(make_timestamp(event_us) AS DATE) AS day, count(*) AS events,
        last(odo ORDER BY event_us, arrival_us, "partition", "offset") FILTER (WHERE odo IS NOT NULL) AS last_odo,
        first(odo ORDER BY event_us, arrival_us, "partition", "offset") FILTER (WHERE odo IS NOT NULL) AS first_odo,
        max(speed) AS max_speed, min(soc) AS min_soc
    FROM kept
    GROUP BY ALL
)
SELECT did, day, events,
    last_odo - COALESCE(
        (SELECT last(e.last_odo ORDER BY e.day) FROM days e WHERE e.did = d.did AND e.day < d.day AND e.last_odo IS NOT NULL),
        first_odo) AS distance_km,
    max_speed, min_soc
FROM days d
