WITH so_far AS (SELECT * FROM ${active_days} WHERE metric_date <= ${today}),
targets AS (
    SELECT member_id, plan_type, signup_date, last_seen, unnest(range(93))::INT AS day_no
    FROM ${member_signups}
    JOIN (SELECT DISTINCT member_id, plan_type FROM members) USING (member_id)
    LEFT JOIN (SELECT member_id, max(metric_date) AS last_seen FROM so_far GROUP BY ALL)
        USING (member_id)
),
counted AS (
    SELECT plan_type, day_no,
           count(*) FILTER (signup_date + day_no <= ${today}) AS eligible,
           count(metric_date) AS active_on,
           count(*) FILTER (last_seen >= signup_date + day_no) AS active_since
    FROM targets t
    LEFT JOIN so_far a ON a.member_id = t.member_id AND a.metric_date = t.signup_date + t.day_no
    GROUP BY plan_type, day_no
)
SELECT *, active_on / nullif(eligible, 0) AS retention_on,
       active_since / nullif(eligible, 0) AS retention_since
FROM counted
