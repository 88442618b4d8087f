-- Each day on which a member was active, once.
SELECT DISTINCT member_id, metric_date
FROM daily_metrics
WHERE member_id IS NOT NULL AND metric_date IS NOT NULL
