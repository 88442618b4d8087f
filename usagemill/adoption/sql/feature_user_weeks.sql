SELECT feature, count(*) AS user_weeks, count(DISTINCT member_id) AS distinct_members,
       (row_number() OVER (ORDER BY count(*) DESC, feature))::INT AS feature_rank
FROM (SELECT DISTINCT member_id, feature, week_start FROM ${events_with_first_use})
GROUP BY feature
