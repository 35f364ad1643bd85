WITH {{decoded_events}}, {{readings}}
SELECT date_trunc('hour', make_timestamp(event_us)) AS hour,
    count(DISTINCT did) AS vehicles,
    count(DISTINCT did) FILTER (WHERE speed > 0) AS moving,
    count(DISTINCT (did, name, "timestamp")) AS events,
    max(speed) AS max_speed
FROM readings
GROUP BY ALL
