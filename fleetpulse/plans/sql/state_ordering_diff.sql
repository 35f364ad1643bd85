WITH {{decoded_events}}, {{readings}}, picked AS (SELECT * FROM readings), {{state_rows}}
SELECT a.did,
    a.odo AS odo_arrival, e.odo AS odo_event,
    a.soc AS soc_arrival, e.soc AS soc_event,
    a.speed AS speed_arrival, e.speed AS speed_event,
    a.ignition AS ignition_arrival, e.ignition AS ignition_event
FROM arrival_state a JOIN event_state e USING (did)
WHERE a.odo IS DISTINCT FROM e.odo OR a.soc IS DISTINCT FROM e.soc
   OR a.speed IS DISTINCT FROM e.speed OR a.ignition IS DISTINCT FROM e.ignition
