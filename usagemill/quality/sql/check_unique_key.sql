WITH keyed AS (
    SELECT 'members' AS source, member_id, NULL::DATE AS key_date, count(*) AS n_rows,
           count(DISTINCT (plan_type, acquisition_channel, signup_date)) AS n_versions
    FROM members GROUP BY member_id
    UNION ALL
    SELECT 'daily_metrics', member_id, metric_date, count(*),
           count(DISTINCT (step_count, sleep_minutes))
    FROM daily_metrics WHERE metric_date IS NOT NULL GROUP BY member_id, metric_date
    UNION ALL
    SELECT 'subscriptions', member_id, start_date, count(*),
           count(DISTINCT (plan_type, end_date, auto_renew))
    FROM subscriptions WHERE start_date IS NOT NULL GROUP BY member_id, start_date
)
SELECT * FROM keyed WHERE member_id IS NOT NULL AND n_rows > 1
