-- The raw events that can be sent, with the fields of their payload.
SELECT *, member_id::VARCHAR AS user_id, event_name AS event_type,
       epoch_ms(event_date::TIMESTAMP) AS time,
       concat_ws('_', member_id, event_date, feature, event_name) AS insert_id
FROM feature_events
WHERE member_id IS NOT NULL AND event_date IS NOT NULL AND feature <> '' AND event_name <> ''
