SELECT feature, week_start, unique_users, new_adopters, repeat_users
FROM ${fct_feature_adoption}
WHERE feature IN (SELECT feature FROM ${top_features})
