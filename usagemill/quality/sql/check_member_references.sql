WITH dated AS (
    SELECT 'feature_events' AS source, member_id, event_date AS day FROM feature_events
    UNION ALL SELECT 'daily_metrics', member_id, metric_date FROM daily_metrics
    UNION ALL SELECT 'sessions', member_id, session_start::DATE FROM sessions
    UNION ALL SELECT 'subscriptions', member_id, start_date FROM subscriptions
    UNION ALL SELECT 'experiment_assignments', member_id, assignment_date
              FROM experiment_assignments
)
SELECT source,
       CASE WHEN member_id IS NULL THEN 'no_member'
            WHEN n_listings IS NULL THEN 'unknown_member'
            WHEN day < signup_date THEN 'before_signup'
            WHEN day >= signup_date THEN 'ok'
            ELSE 'undated' END AS status,
       count(*) AS n_rows, count(DISTINCT member_id) AS n_members
FROM dated
LEFT JOIN (SELECT member_id, count(*) AS n_listings, min(signup_date) AS signup_date
           FROM members GROUP BY ALL) USING (member_id)
GROUP BY ALL
