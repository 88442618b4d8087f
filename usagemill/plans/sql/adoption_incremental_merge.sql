WITH history AS (
    SELECT * FROM feature_events
    WHERE loaded_at < (SELECT date_trunc('month', max(loaded_at)) FROM feature_events)
),
earlier AS (WITH feature_events AS (FROM history) FROM ${fct_feature_adoption})
SELECT a.*,
       CASE WHEN e.unique_users IS NULL THEN 'inserted'
            WHEN (a.unique_users, a.new_adopters, a.repeat_users)
               = (e.unique_users, e.new_adopters, e.repeat_users) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM ${fct_feature_adoption} a
LEFT JOIN earlier e ON e.feature = a.feature AND e.week_start IS NOT DISTINCT FROM a.week_start
