-- The members whose day 30 window is over, and whether they were active in it.
SELECT *, EXISTS (FROM daily_metrics d WHERE d.member_id = s.member_id
                  AND metric_date - signup_date BETWEEN 28 AND 32) AS retained
FROM ${member_signups} s
WHERE signup_date + 32 <= ${today}
