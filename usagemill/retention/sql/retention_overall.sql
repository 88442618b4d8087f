SELECT * EXCLUDE (level, plan_type, acquisition_channel, cohort_week)
FROM ${pooled_retention}
WHERE level = 'overall'
