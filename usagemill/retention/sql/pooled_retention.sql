-- Cohorts pooled at every level that a report uses, without the groups that have a null key.
SELECT CASE grouping(plan_type, acquisition_channel, cohort_week)
           WHEN 1 THEN 'plan_channel' WHEN 3 THEN 'plan' WHEN 5 THEN 'channel' WHEN 6 THEN 'week'
           ELSE 'overall' END AS level,
       plan_type, acquisition_channel, cohort_week,
       coalesce(sum(cohort_size), 0)::BIGINT AS cohort_size,
       coalesce(sum(active_d7), 0)::BIGINT AS active_d7,
       coalesce(sum(active_d30), 0)::BIGINT AS active_d30,
       coalesce(sum(active_d90), 0)::BIGINT AS active_d90,
       sum(active_d7) / nullif(sum(cohort_size), 0) AS retention_d7,
       sum(active_d30) / nullif(sum(cohort_size), 0) AS retention_d30,
       sum(active_d90) / nullif(sum(cohort_size), 0) AS retention_d90
FROM ${fct_retention_cohorts}
GROUP BY GROUPING SETS (
    (plan_type, acquisition_channel), (plan_type), (acquisition_channel), (cohort_week), ())
HAVING (grouping(plan_type) = 1 OR plan_type IS NOT NULL)
   AND (grouping(acquisition_channel) = 1 OR acquisition_channel IS NOT NULL)
   AND (grouping(cohort_week) = 1 OR cohort_week IS NOT NULL)
