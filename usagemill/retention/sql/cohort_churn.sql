SELECT plan_type, acquisition_channel, cohort_week, cohort_size,
       cohort_size - active_d7 AS churned_d7,
       cohort_size - active_d30 AS churned_d30,
       cohort_size - active_d90 AS churned_d90,
       churned_d7 / nullif(cohort_size, 0) AS churn_d7,
       churned_d30 / nullif(cohort_size, 0) AS churn_d30,
       churned_d90 / nullif(cohort_size, 0) AS churn_d90
FROM ${fct_retention_cohorts}
