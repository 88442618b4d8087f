WITH adoption AS ${fct_feature_adoption},
cohorts AS ${fct_retention_cohorts},
checks AS (
    SELECT 'fct_feature_adoption' AS model, 'not_null' AS check_name,
           unnest(['week_start', 'feature', 'unique_users']) AS column_name,
           count(*) - unnest([count(week_start), count(feature), count(unique_users)]) AS failures
    FROM adoption
    UNION ALL
    SELECT 'fct_retention_cohorts', 'not_null',
           unnest(['plan_type', 'acquisition_channel', 'cohort_week', 'cohort_size']),
           count(*) - unnest([count(plan_type), count(acquisition_channel), count(cohort_week),
                              count(cohort_size)])
    FROM cohorts
    UNION ALL
    SELECT 'fct_feature_adoption', 'unique', 'week_start-feature', count(row_key)
    FROM (SELECT row_key FROM ${adoption_row_keys} GROUP BY row_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_retention_cohorts', 'unique', 'plan_type-acquisition_channel-cohort_week',
           count(row_key)
    FROM (SELECT format('{}-{}-{}', plan_type, acquisition_channel, cohort_week::VARCHAR) AS row_key
          FROM cohorts GROUP BY row_key HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM checks
