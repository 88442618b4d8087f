SELECT cohort_week, horizon_day, active / nullif(cohort_size, 0) AS retention,
       cohort_week::VARCHAR AS week_label,
       round_even(100 * active / nullif(cohort_size, 0), 0)::INT || '%' AS cell_label
FROM (
    SELECT cohort_week, cohort_size, unnest([7, 30, 90]) AS horizon_day,
           unnest([active_d7, active_d30, active_d90]) AS active
    FROM ${earliest_cohorts}
)
