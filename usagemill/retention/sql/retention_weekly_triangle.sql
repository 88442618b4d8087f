WITH member_weeks AS (
    SELECT *, unnest(generate_series(0, (${today} - cohort_week) // 7))::INT AS week_no
    FROM (SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week FROM ${member_signups})
    WHERE cohort_week <= ${today}
),
so_far AS (SELECT * FROM ${active_days} WHERE metric_date <= ${today})
SELECT cohort_week, week_no, count(DISTINCT w.member_id) AS cohort_size,
       count(DISTINCT a.member_id) AS active, active / cohort_size AS retention
FROM member_weeks w
LEFT JOIN so_far a ON a.member_id = w.member_id AND a.metric_date >= w.signup_date
    AND date_trunc('week', a.metric_date)::DATE = w.cohort_week + 7 * w.week_no
GROUP BY cohort_week, week_no
