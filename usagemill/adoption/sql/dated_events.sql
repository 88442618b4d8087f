-- The events that name a member, a feature and a date.
SELECT *, date_trunc('week', event_date)::DATE AS week_start
FROM feature_events
WHERE member_id IS NOT NULL AND feature IS NOT NULL AND event_date IS NOT NULL
