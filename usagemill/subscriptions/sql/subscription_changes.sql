WITH periods AS (
    SELECT *, list_position(['free', 'pro', 'enterprise'], plan_type) AS level
    FROM subscriptions
    WHERE member_id IS NOT NULL AND start_date <= coalesce(end_date, start_date)
      AND plan_type IN ('free', 'pro', 'enterprise')
    QUALIFY row_number() OVER (
        PARTITION BY member_id, start_date
        ORDER BY level DESC, end_date DESC NULLS FIRST, auto_renew DESC NULLS LAST) = 1
),
changes AS (
    SELECT start_date AS change_date,
           CASE sign(level - lag(level) OVER history)
               WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'renewal'
               ELSE 'start' END AS kind,
           lag(plan_type) OVER history AS from_plan, plan_type AS to_plan
    FROM periods
    WINDOW history AS (PARTITION BY member_id ORDER BY start_date)
    UNION ALL
    SELECT end_date, 'cancel', plan_type, NULL
    FROM periods
    QUALIFY start_date = max(start_date) OVER (PARTITION BY member_id)
        AND end_date IS NOT NULL AND NOT auto_renew
)
SELECT date_trunc('month', change_date)::DATE AS month_start, kind, from_plan, to_plan,
       count(*) AS n_changes
FROM changes
GROUP BY ALL
