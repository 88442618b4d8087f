SELECT 'fct_feature_adoption' AS model, count(*) AS row_count FROM ${fct_feature_adoption}
UNION ALL
SELECT 'fct_retention_cohorts', count(*) FROM ${fct_retention_cohorts}
