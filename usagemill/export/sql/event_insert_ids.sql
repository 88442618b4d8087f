SELECT member_id, event_date, feature, event_name,
       member_id || '_' || event_date || '_' || feature || '_' || event_name AS insert_id
FROM feature_events
