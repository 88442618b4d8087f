SELECT member_id, feature, min(event_date) AS first_event_date,
       date_trunc('week', min(event_date))::DATE AS first_week
FROM feature_events
WHERE member_id IS NOT NULL AND feature IS NOT NULL
GROUP BY member_id, feature
