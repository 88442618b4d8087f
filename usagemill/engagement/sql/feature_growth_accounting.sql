WITH used AS (
    SELECT DISTINCT member_id, feature, week_start
    FROM ${dated_events}
    WHERE event_date <= (SELECT max(loaded_at)::DATE FROM feature_events)
),
this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY member_id, feature) AS is_new
    FROM used
),
week_before AS (SELECT member_id, feature, week_start + 7 AS week_start, TRUE AS was_used FROM used)
SELECT feature, week_start, count(is_new) AS active_members,
       count(*) FILTER (is_new) AS new_members,
       count(is_new) FILTER (was_used) AS retained,
       active_members - new_members - retained AS resurrected,
       count(*) FILTER (is_new IS NULL) AS churned
FROM this_week FULL JOIN week_before USING (member_id, feature, week_start)
WHERE week_start <= (SELECT max(loaded_at)::DATE FROM feature_events)
GROUP BY feature, week_start
