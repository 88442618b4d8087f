WITH monthly AS (
    SELECT member_id, date_trunc('month', metric_date)::DATE AS month_start,
           count(*)::INT AS active_days
    FROM ${active_days}
    GROUP BY ALL
)
SELECT month_start, active_days, count(*) AS members,
       (SELECT count(*) FROM monthly o
        WHERE o.month_start = m.month_start AND o.active_days >= m.active_days) AS members_at_least,
       count(*) / (SELECT count(*) FROM monthly o WHERE o.month_start = m.month_start) AS share
FROM monthly m
GROUP BY month_start, active_days
