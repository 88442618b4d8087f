WITH RECURSIVE member_weeks AS (
    SELECT member_id,
           unnest(generate_series(date_trunc('week', signup_date), date_trunc('week', ${today} - 7),
                                  INTERVAL 7 DAY))::DATE AS week
    FROM ${member_signups}
),
levels AS (
    SELECT w.member_id, week,
           CASE WHEN count(metric_date) = 0 THEN 'idle' WHEN count(metric_date) <= 2 THEN 'light'
                WHEN count(metric_date) <= 4 THEN 'regular' ELSE 'heavy' END AS state
    FROM member_weeks w
    LEFT JOIN ${active_days} a
        ON a.member_id = w.member_id AND date_trunc('week', metric_date)::DATE = week
    GROUP BY w.member_id, week
),
moves AS (
    SELECT state, lead(state) OVER (PARTITION BY member_id ORDER BY week) AS next_state FROM levels
),
chances AS (
    SELECT p.*,
           coalesce((SELECT avg((m.next_state = p.next_state)::INT) FROM moves m
                     WHERE m.state = p.state), (p.state = p.next_state)::INT) AS chance
    FROM (SELECT state, unnest(['idle', 'light', 'regular', 'heavy']) AS next_state
          FROM (SELECT unnest(['idle', 'light', 'regular', 'heavy']) AS state)) p
),
projected AS (
    SELECT 0 AS weeks_ahead, state,
           (SELECT count(*) FROM moves m WHERE m.state = c.state AND m.next_state IS NULL)::DOUBLE
               AS expected_members
    FROM chances c WHERE state = next_state
    UNION ALL
    SELECT weeks_ahead + 1, next_state, sum(expected_members * chance)
    FROM projected JOIN chances USING (state)
    WHERE weeks_ahead < 13
    GROUP BY weeks_ahead, next_state
)
SELECT * FROM projected
