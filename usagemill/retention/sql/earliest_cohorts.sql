SELECT * FROM ${retention_by_cohort_week} ORDER BY cohort_week LIMIT 20
