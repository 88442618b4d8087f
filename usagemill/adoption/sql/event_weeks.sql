SELECT member_id, event_date, feature, date_trunc('week', event_date)::DATE AS week_start
FROM feature_events
