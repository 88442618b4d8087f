WITH cut AS (SELECT coalesce(date_trunc('month', max(loaded_at)), 'infinity') FROM daily_metrics),
earlier_members AS (SELECT * FROM members WHERE loaded_at < (FROM cut)),
earlier_metrics AS (SELECT * FROM daily_metrics WHERE loaded_at < (FROM cut)),
earlier AS (
    WITH members AS (FROM earlier_members), daily_metrics AS (FROM earlier_metrics)
    FROM ${fct_retention_cohorts}
)
SELECT c.*,
       CASE WHEN e.cohort_size IS NULL THEN 'inserted'
            WHEN (c.cohort_size, c.active_d7, c.active_d30, c.active_d90)
               = (e.cohort_size, e.active_d7, e.active_d30, e.active_d90) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM ${fct_retention_cohorts} c
LEFT JOIN earlier e ON e.plan_type IS NOT DISTINCT FROM c.plan_type
    AND e.acquisition_channel IS NOT DISTINCT FROM c.acquisition_channel
    AND e.cohort_week IS NOT DISTINCT FROM c.cohort_week
