SELECT member_id, signup_date, cohort_week,
       bool_or(in_d7) AS in_d7, bool_or(in_d30) AS in_d30, bool_or(in_d90) AS in_d90
FROM ${activity_in_windows}
WHERE member_id IS NOT NULL
GROUP BY ALL
