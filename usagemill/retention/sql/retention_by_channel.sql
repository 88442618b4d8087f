SELECT * EXCLUDE (level, plan_type, cohort_week)
FROM ${pooled_retention}
WHERE level = 'channel'
