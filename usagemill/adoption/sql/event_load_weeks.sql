-- Every week from that of the first load of events through that of the last.
SELECT unnest(generate_series(
           date_trunc('week', min(loaded_at)), date_trunc('week', max(loaded_at)), INTERVAL 7 DAY
       ))::DATE AS week_start
FROM feature_events
