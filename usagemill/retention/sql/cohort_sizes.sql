SELECT plan_type, acquisition_channel, cohort_week, cohort_size FROM ${fct_retention_cohorts}
