WITH subscribed AS (
    SELECT m.* REPLACE (
        (SELECT s.plan_type FROM subscriptions s
         WHERE s.member_id = m.member_id AND s.start_date <= m.signup_date
           AND (s.end_date IS NULL OR m.signup_date <= s.end_date)
         ORDER BY s.start_date DESC, s.plan_type NULLS LAST LIMIT 1) AS plan_type)
    FROM members m
)
SELECT * FROM (WITH members AS (FROM subscribed) FROM ${fct_retention_cohorts})
