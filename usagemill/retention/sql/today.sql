-- The date of the latest load of activity.
SELECT max(loaded_at)::DATE FROM daily_metrics
