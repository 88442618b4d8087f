SELECT * FROM ${fct_feature_adoption} ORDER BY week_start NULLS LAST, feature
