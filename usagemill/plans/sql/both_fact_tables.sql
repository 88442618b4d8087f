SELECT 'fct_feature_adoption' AS model, * RENAME (unique_users AS n_members)
FROM ${fct_feature_adoption}
UNION ALL BY NAME
SELECT 'fct_retention_cohorts' AS model,
       * RENAME (cohort_size AS n_members, cohort_week AS week_start)
FROM ${fct_retention_cohorts}
