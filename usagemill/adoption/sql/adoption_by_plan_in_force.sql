WITH priced AS (
    SELECT e.*,
           (SELECT s.plan_type FROM subscriptions s
            WHERE s.member_id = e.member_id AND s.start_date <= e.event_date
              AND (s.end_date IS NULL OR e.event_date <= s.end_date)
            ORDER BY s.start_date DESC, s.plan_type NULLS LAST LIMIT 1) AS plan_type
    FROM ${events_with_first_use} e
    WHERE event_date IS NOT NULL
)
SELECT week_start, feature, plan_type,
       count(DISTINCT member_id) AS unique_users,
       count(DISTINCT member_id) FILTER (event_date = first_event_date) AS new_adopters
FROM priced
GROUP BY ALL
