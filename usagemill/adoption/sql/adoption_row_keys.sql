SELECT week_start, feature, format('{}-{}', week_start::VARCHAR, feature) AS row_key
FROM ${fct_feature_adoption}
