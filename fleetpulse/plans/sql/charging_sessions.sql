WITH {{decoded_events}}, {{readings}}, {{kept}},
placed AS (
    SELECT *, row_number() OVER earlier AS place, last_value(odo IGNORE NULLS) OVER earlier AS last_odo
    FROM kept
    WINDOW earlier AS (PARTITION BY did ORDER BY event_us, arrival_us, "partition", "offset" ROWS UNBOUNDED PRECEDING)
),
charges AS (
    SELECT *, soc < lag(soc) OVER (PARTITION BY did ORDER BY place) AS falls FROM placed WHERE soc BETWEEN 0 AND 100
),
stretches AS (
    SELECT *, count(*) FILTER (WHERE falls) OVER (PARTITION BY did ORDER BY place) AS stretch FROM charges
),
levels AS (
    SELECT *, min(soc) OVER whole AS low, max(soc) OVER whole AS high
    FROM stretches
    WINDOW whole AS (PARTITION BY did, stretch)
)
SELECT did,
    max_by("partition", place) FILTER (WHERE soc = low) AS "partition",
    max_by("offset", place) FILTER (WHERE soc = low) AS "offset",
    make_timestamp(max_by(event_us, place) FILTER (WHERE soc = low)) AS start_ts,
    make_timestamp(min_by(event_us, place) FILTER (WHERE soc = high)) AS end_ts,
    low AS soc_start, high AS soc_end,
    last(last_odo ORDER BY place) FILTER (WHERE soc = low) AS odo
FROM levels
WHERE low < high
GROUP BY did, stretch, low, high
