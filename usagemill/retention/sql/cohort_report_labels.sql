SELECT plan_type, acquisition_channel, cohort_week::VARCHAR AS week_label,
       array_to_string(
           list_transform(string_split(plan_type, ' '), lambda w: upper(w[1:1]) || lower(w[2:])),
           ' ') || repeat(' ', 10 - length(plan_type)) AS plan_label,
       format('{:>6}', format('{:,}', cohort_size)) AS size_label,
       printf('%.1f%%', round_even(1000 * active_d7 / nullif(cohort_size, 0), 0) / 10)
           AS d7_label,
       printf('%.1f%%', round_even(1000 * active_d30 / nullif(cohort_size, 0), 0) / 10)
           AS d30_label,
       printf('%.1f%%', round_even(1000 * active_d90 / nullif(cohort_size, 0), 0) / 10)
           AS d90_label
FROM ${fct_retention_cohorts}
