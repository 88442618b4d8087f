SELECT grain, date_trunc(grain, session_start)::DATE AS period_start,
       count(DISTINCT member_id) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sessions)
WHERE member_id IS NOT NULL AND session_start IS NOT NULL
GROUP BY ALL
