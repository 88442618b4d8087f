SELECT * EXCLUDE (cohort_week) FROM ${pooled_retention} WHERE level <> 'week'
