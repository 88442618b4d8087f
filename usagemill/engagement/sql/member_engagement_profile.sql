WITH listed AS (
    SELECT member_id, min(signup_date) AS signup_date
    FROM members WHERE member_id IS NOT NULL GROUP BY ALL
),
activity AS (
    SELECT member_id, count(*) AS n_days, max(metric_date) AS last_active_date
    FROM ${active_days} WHERE metric_date <= ${today} GROUP BY ALL
),
features AS (
    SELECT member_id, count(*) AS n_used,
           first(feature ORDER BY n_days DESC, feature) AS top_feature
    FROM (SELECT member_id, feature, count(DISTINCT event_date) AS n_days
          FROM feature_events WHERE feature IS NOT NULL GROUP BY ALL)
    GROUP BY member_id
),
visits AS (
    SELECT member_id, count(*) AS n_visits
    FROM (SELECT DISTINCT * FROM sessions WHERE session_start IS NOT NULL) GROUP BY ALL
)
SELECT member_id, signup_date, coalesce(n_days, 0) AS active_days, last_active_date,
       (${today} - last_active_date)::INT AS days_idle,
       coalesce(n_used, 0) AS n_features, top_feature, coalesce(n_visits, 0) AS n_sessions
FROM listed
LEFT JOIN activity USING (member_id)
LEFT JOIN features USING (member_id)
LEFT JOIN visits USING (member_id)
