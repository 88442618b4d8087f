SELECT *,
       (first_event_date BETWEEN week_start AND week_start + 6) IS TRUE AS is_new,
       (first_event_date < week_start) IS TRUE AS is_repeat
FROM ${events_with_first_use}
