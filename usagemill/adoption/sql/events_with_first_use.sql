SELECT member_id, event_date, feature, event_name,
       date_trunc('week', event_date)::DATE AS week_start,
       min(event_date) OVER (PARTITION BY member_id, feature) AS first_event_date
FROM feature_events
WHERE member_id IS NOT NULL AND feature IS NOT NULL
