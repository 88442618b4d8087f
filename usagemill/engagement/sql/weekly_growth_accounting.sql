WITH active AS (
    SELECT DISTINCT member_id, date_trunc('week', metric_date)::DATE AS week_start
    FROM ${active_days}
    WHERE metric_date <= ${today}
),
this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY member_id) AS is_new FROM active
),
week_before AS (SELECT member_id, week_start + 7 AS week_start, TRUE AS was_active FROM active)
SELECT week_start, count(is_new) AS active_members,
       count(*) FILTER (is_new) AS new_members,
       count(is_new) FILTER (was_active) AS retained,
       active_members - new_members - retained AS resurrected,
       count(*) FILTER (is_new IS NULL) AS churned
FROM this_week FULL JOIN week_before USING (member_id, week_start)
WHERE week_start <= ${today}
GROUP BY week_start
