SELECT * REPLACE (
    (2000 * active_d7 + cohort_size) // nullif(2 * cohort_size, 0) / 1000 AS retention_d7,
    (2000 * active_d30 + cohort_size) // nullif(2 * cohort_size, 0) / 1000 AS retention_d30,
    (2000 * active_d90 + cohort_size) // nullif(2 * cohort_size, 0) / 1000 AS retention_d90)
FROM ${fct_retention_cohorts}
ORDER BY cohort_week NULLS LAST
