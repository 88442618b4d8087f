SELECT DISTINCT event_date, event_date - (isodow(event_date)::INT - 1) AS week_start
FROM feature_events
