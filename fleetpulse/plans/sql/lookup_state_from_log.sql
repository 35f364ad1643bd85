WITH {{decoded_events}}, {{readings}}, picked AS (SELECT * FROM readings WHERE did = '7781'), {{state_rows}}
SELECT * FROM arrival_state
