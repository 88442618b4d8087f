-- Decided day by day. A run that reaches the day after all the member's dates never ends.
WITH periods AS (
    SELECT DISTINCT *,
           max(greatest(start_date, end_date)) OVER (PARTITION BY member_id) + 1 AS horizon
    FROM subscriptions
    WHERE member_id IS NOT NULL
),
covered AS (
    SELECT *, start_date + unnest(generate_series(0, coalesce(end_date, horizon) - start_date))::INT
                  AS day
    FROM periods
),
winners AS (
    SELECT member_id, day, plan_type, horizon FROM covered
    QUALIFY row_number() OVER (
        PARTITION BY member_id, day ORDER BY start_date DESC, plan_type NULLS LAST) = 1
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY member_id, plan_type ORDER BY day))::INT AS run
    FROM winners
)
SELECT member_id, min(day) AS valid_from, nullif(max(day), horizon) AS valid_to, plan_type
FROM runs
GROUP BY member_id, plan_type, run, horizon
