SELECT plan_type, acquisition_channel, cohort_week,
       count(DISTINCT member_id) AS cohort_size,
       count(DISTINCT member_id) FILTER (in_d7) AS active_d7,
       count(DISTINCT member_id) FILTER (in_d30) AS active_d30,
       count(DISTINCT member_id) FILTER (in_d90) AS active_d90,
       if(cohort_size > 0, active_d7 / cohort_size, NULL) AS retention_d7,
       if(cohort_size > 0, active_d30 / cohort_size, NULL) AS retention_d30,
       if(cohort_size > 0, active_d90 / cohort_size, NULL) AS retention_d90
FROM ${activity_in_windows}
GROUP BY plan_type, acquisition_channel, cohort_week
