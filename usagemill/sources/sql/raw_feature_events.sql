SELECT member_id, event_date, feature, event_name, loaded_at
FROM feature_events
