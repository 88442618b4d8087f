WITH counted AS (
    SELECT 'members' AS source, count(*) AS n_rows,
           unnest(['member_id', 'plan_type', 'acquisition_channel', 'signup_date']) AS column_name,
           unnest([count(member_id), count(plan_type), count(acquisition_channel),
                   count(signup_date)]) AS n_filled
    FROM members
    UNION ALL
    SELECT 'daily_metrics', count(*), unnest(['member_id', 'metric_date']),
           unnest([count(member_id), count(metric_date)])
    FROM daily_metrics
    UNION ALL
    SELECT 'feature_events', count(*), unnest(['member_id', 'event_date', 'feature', 'event_name']),
           unnest([count(member_id), count(event_date), count(feature), count(event_name)])
    FROM feature_events
)
SELECT source, column_name, n_rows, n_rows - n_filled AS null_count, n_rows = n_filled AS passed
FROM counted
