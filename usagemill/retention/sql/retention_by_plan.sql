SELECT * EXCLUDE (level, acquisition_channel, cohort_week)
FROM ${pooled_retention}
WHERE level = 'plan'
