-- Each member's days from signup through their last active day, and whether they are gone.
SELECT member_id, (last_day - signup_date + 1)::INT AS lifetime_days,
       ${today} - last_day > 30 AS is_gone
FROM (
    SELECT *, coalesce((SELECT max(metric_date) FROM daily_metrics d
                        WHERE d.member_id = s.member_id
                          AND metric_date BETWEEN signup_date AND ${today}),
                       signup_date) AS last_day
    FROM ${member_signups} s
    WHERE signup_date <= ${today}
)
