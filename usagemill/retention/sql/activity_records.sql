SELECT member_id, metric_date FROM daily_metrics
