WITH {{decoded_events}}, {{readings}}, picked AS (SELECT * FROM readings), {{state_rows}}
SELECT * FROM arrival_state
