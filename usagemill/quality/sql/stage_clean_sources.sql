WITH raw AS (
    SELECT 'members' AS source, member_id, signup_date AS day, loaded_at,
           plan_type IS NULL OR acquisition_channel IS NULL AS is_incomplete,
           [plan_type, acquisition_channel] AS others
    FROM members
    UNION ALL
    SELECT 'feature_events', member_id, event_date, loaded_at, feature IS NULL,
           [feature, event_name]
    FROM feature_events
    UNION ALL
    SELECT 'daily_metrics', member_id, metric_date, loaded_at, FALSE,
           [step_count::VARCHAR, sleep_minutes::VARCHAR]
    FROM daily_metrics
), judged AS (
    SELECT *, CASE WHEN member_id IS NULL OR day IS NULL OR is_incomplete THEN 'missing_field'
                   WHEN day > loaded_at::DATE THEN 'future_date'
                   WHEN day < signup THEN 'before_signup' END AS fault
    FROM raw
    LEFT JOIN (SELECT member_id, min(signup_date) AS signup FROM members GROUP BY member_id)
        USING (member_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, member_id, day, others, fault) AS copy_no
    FROM judged
)
SELECT source, date_trunc('week', day)::DATE AS week_start,
       coalesce(fault, if(copy_no = 1, 'kept', 'repeat')) AS status,
       count(*) AS n_rows, count(DISTINCT member_id) AS n_members
FROM numbered
GROUP BY ALL
