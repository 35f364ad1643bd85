WITH {{decoded_events}}, {{readings}},
picked AS (SELECT * FROM readings WHERE record_ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00:00'),
{{state_rows}}
SELECT * FROM arrival_state
