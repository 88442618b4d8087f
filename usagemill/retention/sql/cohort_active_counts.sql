SELECT plan_type, acquisition_channel, cohort_week, active_d7, active_d30, active_d90
FROM ${fct_retention_cohorts}
