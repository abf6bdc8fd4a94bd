-- Entity-event rows inside the default window, both ends inclusive.
SELECT entity_id, target_entity_id, event FROM entity_log
WHERE event_time BETWEEN TIMESTAMPTZ '2025-08-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
