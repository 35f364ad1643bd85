WITH {{decoded_events}}, {{readings}}, picked AS (SELECT * FROM readings), {{state_rows}}
SELECT COALESCE(s.did, a.did) AS did,
    s.did IS NOT NULL AS in_store,
    a.did IS NOT NULL AS in_log,
    CASE WHEN s.did IS NOT NULL AND a.did IS NOT NULL THEN
        (s.odo IS DISTINCT FROM a.odo OR s.soc IS DISTINCT FROM a.soc OR s.speed IS DISTINCT FROM a.speed
         OR s.ignition IS DISTINCT FROM a.ignition OR s."eventTime" IS DISTINCT FROM a."eventTime")
    END AS differs
FROM state_store s FULL OUTER JOIN arrival_state a ON s.did = a.did
