WITH adoption AS (SELECT * FROM ${fct_feature_adoption} WHERE week_start IS NOT NULL),
points AS (
    SELECT feature,
           unnest((SELECT list(week_start ORDER BY week_start)[5:-2] FROM ${event_load_weeks}))
               AS week
    FROM (SELECT DISTINCT feature FROM adoption)
),
compared AS (
    SELECT feature, week,
           sum(if(week_start = week, unique_users, 0))::BIGINT AS users,
           sum(if(week_start = week - 7, unique_users, 0))::BIGINT AS previous_users,
           sum(if(week_start BETWEEN week - 28 AND week - 7, unique_users, 0)) / 4 AS baseline
    FROM points JOIN adoption USING (feature)
    GROUP BY feature, week
)
SELECT feature, week AS week_start, users AS unique_users, previous_users, baseline,
       CASE WHEN baseline >= 10 AND users < baseline / 2 THEN 'drop'
            WHEN users >= 10 AND users > 2 * baseline THEN 'spike'
            ELSE 'none' END AS alert
FROM compared
